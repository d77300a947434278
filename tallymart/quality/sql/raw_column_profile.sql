WITH cells (table_name, column_name, cell) AS (
    SELECT 'raw_orders', * FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_orders)
        UNPIVOT INCLUDE NULLS (cell FOR name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'raw_customers', * FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_customers)
        UNPIVOT INCLUDE NULLS (cell FOR name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'raw_order_items', * FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_order_items)
        UNPIVOT INCLUDE NULLS (cell FOR name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'raw_order_payments', * FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_order_payments)
        UNPIVOT INCLUDE NULLS (cell FOR name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'raw_products', * FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_products)
        UNPIVOT INCLUDE NULLS (cell FOR name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'raw_category_translation', * FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_category_translation)
        UNPIVOT INCLUDE NULLS (cell FOR name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'raw_sellers', * FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_sellers)
        UNPIVOT INCLUDE NULLS (cell FOR name IN (COLUMNS(*)))
)
SELECT table_name, column_name, count(*) AS row_count, count(*) - count(cell) AS null_count,
    count(DISTINCT if(is_number AND cell = '-0.0', '0.0', cell)) AS distinct_count,
    if(is_number, NULL, count(*) FILTER (trim(cell, ' ') = '')) AS blank_count,
    if(is_number, NULL, max(length(cell)))::INT AS max_length
FROM (
    SELECT *, regexp_matches(column_name, '(prefix|item_id|price|value|sequential|installments|lenght|qty|_g|_cm)$')
        AS is_number
    FROM cells
)
GROUP BY table_name, column_name, is_number
