-- Each table's rows that are left after each step; an outcome's count is the fall from one step to the next.
WITH remaining (table_name, step, outcome, n) AS (
    SELECT 'raw_orders', 1, 'null_key', count(*) FROM raw_orders
    UNION ALL SELECT 'raw_orders', 2, 'header', count(col0) FROM raw_orders
    UNION ALL SELECT 'raw_orders', 3, 'duplicate', count(*) FROM raw_orders WHERE col0 <> 'order_id'
    UNION ALL SELECT 'raw_orders', 4, 'kept', count(*) FROM clean_orders
    UNION ALL SELECT 'raw_customers', 1, 'duplicate', count(*) FROM raw_customers
    UNION ALL SELECT 'raw_customers', 2, 'bad_state', count(DISTINCT [customer_unique_id]) FROM raw_customers
    UNION ALL SELECT 'raw_customers', 3, 'kept', count(*) FROM clean_customers
    UNION ALL SELECT 'raw_order_items', 1, 'bad_amount', count(*) FROM raw_order_items
    UNION ALL SELECT 'raw_order_items', 2, 'kept', count(*) FROM clean_order_items
    UNION ALL SELECT 'raw_products', 1, 'null_key', count(*) FROM raw_products
    UNION ALL SELECT 'raw_products', 2, 'no_translation', count(product_id) FROM raw_products
    UNION ALL SELECT 'raw_products', 3, 'kept', count(*) FROM clean_products
    UNION ALL SELECT 'raw_order_payments', 1, 'null_key', count(*) FROM raw_order_payments
    UNION ALL SELECT 'raw_order_payments', 2, 'bad_amount', count(order_id) FROM raw_order_payments
    UNION ALL SELECT 'raw_order_payments', 3, 'duplicate', count(order_id) FROM raw_order_payments
        WHERE try_cast(payment_value::VARCHAR AS DECIMAL(14, 2)) > 0
    UNION ALL SELECT 'raw_order_payments', 4, 'kept', count(*) FROM clean_payments
    UNION ALL SELECT 'raw_sellers', 1, 'null_key', count(*) FROM raw_sellers
    UNION ALL SELECT 'raw_sellers', 2, 'duplicate', count(seller_id) FROM raw_sellers
    UNION ALL SELECT 'raw_sellers', 3, 'bad_state', count(DISTINCT seller_id) FROM raw_sellers
    UNION ALL SELECT 'raw_sellers', 4, 'kept', count(*) FROM clean_sellers
)
SELECT table_name, outcome, n - lead(n, 1, 0) OVER (PARTITION BY table_name ORDER BY step) AS row_count
FROM remaining
QUALIFY row_count > 0
