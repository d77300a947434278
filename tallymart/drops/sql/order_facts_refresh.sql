SELECT order_id, customer_id, customer_unique_id, customer_city, customer_state, order_status,
    order_purchase_timestamp, order_delivered_customer_date,
    owed::DOUBLE AS order_calculated_total, paid::DOUBLE AS order_paid_total,
    CASE WHEN paid IS NULL THEN 'unpaid' WHEN owed - paid > 0.01 THEN 'underpaid'
        WHEN paid - owed > 0.01 THEN 'overpaid' WHEN owed IS NOT NULL THEN 'fully_paid' END AS payment_status,
    coalesce(units, 0) AS total_items_count, coalesce(products, 0) AS unique_products_count,
    (order_delivered_customer_date::DATE - order_purchase_timestamp::DATE)::INT AS days_to_delivery,
    2025 AS year, 10 AS month
FROM orders_upsert
JOIN (SELECT * EXCLUDE (paid) FROM order_balances WHERE units > 0) USING (order_id)
JOIN (SELECT order_id, sum(payment_value::DECIMAL(18, 2)) AS paid FROM payments_merge GROUP BY ALL) USING (order_id)
JOIN clean_customers USING (customer_id)
