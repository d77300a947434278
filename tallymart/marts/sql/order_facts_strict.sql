SELECT order_id, customer_id, customer_unique_id, customer_city, customer_state, order_status,
    order_purchase_timestamp, order_delivered_customer_date,
    owed::DOUBLE AS order_calculated_total, paid::DOUBLE AS order_paid_total,
    CASE WHEN paid IS NULL THEN 'unpaid' WHEN owed - paid > 0.01 THEN 'underpaid'
        WHEN paid - owed > 0.01 THEN 'overpaid' WHEN owed IS NOT NULL THEN 'fully_paid' END AS payment_status,
    coalesce(units, 0) AS total_items_count, coalesce(products, 0) AS unique_products_count,
    (order_delivered_customer_date::DATE - order_purchase_timestamp::DATE)::INT AS days_to_delivery,
    year(order_purchase_timestamp)::INT AS year, month(order_purchase_timestamp)::INT AS month
FROM clean_orders
LEFT JOIN order_balances USING (order_id)
LEFT JOIN clean_customers_strict USING (customer_id)
