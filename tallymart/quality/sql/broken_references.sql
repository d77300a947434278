WITH named AS (
    SELECT 'orders' AS table_name, 'customer_id' AS column_name, customer_id AS key_value FROM clean_orders
    UNION ALL SELECT 'order_items', 'order_id', order_id FROM clean_order_items
    UNION ALL SELECT 'order_items', 'product_id', product_id FROM clean_order_items
    UNION ALL SELECT 'order_items', 'seller_id', seller_id FROM clean_order_items
    UNION ALL SELECT 'payments', 'order_id', order_id FROM clean_payments
), known AS (
    SELECT 'customer_id' AS column_name, customer_id AS key_value FROM clean_customers_strict
    UNION SELECT 'order_id', order_id FROM clean_orders
    UNION SELECT 'product_id', product_id FROM clean_products
    UNION SELECT 'seller_id', seller_id FROM clean_sellers
), broken AS (
    SELECT table_name, column_name, key_value, count(*) AS row_count
    FROM named ANTI JOIN known USING (column_name, key_value)
    GROUP BY ALL
)
SELECT b.table_name, b.column_name, b.key_value, b.row_count,
    CASE WHEN count(k.key_value) = 1 THEN min(k.key_value) END AS suggested_id
FROM broken b
LEFT JOIN known k ON k.column_name = b.column_name AND lower(trim(k.key_value, ' ')) = lower(trim(b.key_value, ' '))
GROUP BY ALL
