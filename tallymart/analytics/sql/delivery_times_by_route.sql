WITH deliveries AS (
    SELECT DISTINCT order_id, seller_state, customer_state,
        (order_delivered_customer_date::DATE - order_purchase_timestamp::DATE)::INT AS days,
        order_delivered_customer_date::DATE > order_estimated_delivery_date::DATE AS is_late
    FROM clean_orders
    JOIN clean_customers_strict USING (customer_id)
    JOIN clean_order_items USING (order_id)
    JOIN clean_sellers USING (seller_id)
    WHERE order_delivered_customer_date >= order_purchase_timestamp
)
SELECT seller_state, customer_state, count(*) AS order_count, avg(days) AS avg_days,
    list(days ORDER BY days)[(count(*) + 1) // 2] AS median_days,
    list(days ORDER BY days)[(9 * count(*) + 9) // 10] AS p90_days,
    count(*) FILTER (is_late) AS late_orders
FROM deliveries
GROUP BY ALL
