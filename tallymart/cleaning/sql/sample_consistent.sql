WITH sampled AS (
    SELECT *
    FROM (
        SELECT 'orders' AS table_name, order_id, customer_id FROM clean_orders
        UNION ALL BY NAME SELECT 'order_items' AS table_name, order_id, product_id FROM clean_order_items
        UNION ALL BY NAME SELECT 'payments' AS table_name, order_id FROM clean_payments
    )
    WHERE ('0x' || md5(order_id)[1:8])::BIGINT % 10 = 0
)
SELECT table_name, key_value, count(*) AS row_count
FROM (
    SELECT table_name, order_id AS key_value FROM sampled
    UNION ALL SELECT 'customers', customer_id FROM clean_customers SEMI JOIN sampled USING (customer_id)
    UNION ALL SELECT 'products', product_id FROM clean_products SEMI JOIN sampled USING (product_id)
)
GROUP BY ALL
