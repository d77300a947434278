SELECT 'raw_orders' AS table_name, col0 AS key_value, count(*) AS row_count, count(DISTINCT t) AS version_count,
    concat_ws(',',
        if(count(DISTINCT [col1]) > 1, 'col1', NULL),
        if(count(DISTINCT [col2]) > 1, 'col2', NULL),
        if(count(DISTINCT [col3]) > 1, 'col3', NULL),
        if(count(DISTINCT [col4]) > 1, 'col4', NULL),
        if(count(DISTINCT [col5]) > 1, 'col5', NULL),
        if(count(DISTINCT [col6]) > 1, 'col6', NULL),
        if(count(DISTINCT [col7]) > 1, 'col7', NULL)
    ) AS differing_columns
FROM raw_orders t WHERE col0 <> 'order_id' GROUP BY ALL HAVING count(*) > 1
UNION ALL
SELECT 'raw_customers' AS table_name, customer_id AS key_value, count(*) AS row_count,
    count(DISTINCT t) AS version_count,
    concat_ws(',',
        if(count(DISTINCT [customer_unique_id]) > 1, 'customer_unique_id', NULL),
        if(count(DISTINCT [customer_zip_code_prefix]) > 1, 'customer_zip_code_prefix', NULL),
        if(count(DISTINCT [customer_city]) > 1, 'customer_city', NULL),
        if(count(DISTINCT [customer_state]) > 1, 'customer_state', NULL)
    ) AS differing_columns
FROM raw_customers t WHERE customer_id IS NOT NULL GROUP BY ALL HAVING count(*) > 1
UNION ALL
SELECT 'raw_products' AS table_name, product_id AS key_value, count(*) AS row_count, count(DISTINCT t) AS version_count,
    concat_ws(',',
        if(count(DISTINCT [product_category_name]) > 1, 'product_category_name', NULL),
        if(count(DISTINCT [product_name_lenght]) > 1, 'product_name_lenght', NULL),
        if(count(DISTINCT [product_description_lenght]) > 1, 'product_description_lenght', NULL),
        if(count(DISTINCT [product_photos_qty]) > 1, 'product_photos_qty', NULL),
        if(count(DISTINCT [product_weight_g]) > 1, 'product_weight_g', NULL),
        if(count(DISTINCT [product_length_cm]) > 1, 'product_length_cm', NULL),
        if(count(DISTINCT [product_height_cm]) > 1, 'product_height_cm', NULL),
        if(count(DISTINCT [product_width_cm]) > 1, 'product_width_cm', NULL)
    ) AS differing_columns
FROM raw_products t WHERE product_id IS NOT NULL GROUP BY ALL HAVING count(*) > 1
UNION ALL
SELECT 'raw_sellers' AS table_name, seller_id AS key_value, count(*) AS row_count, count(DISTINCT t) AS version_count,
    concat_ws(',',
        if(count(DISTINCT [seller_zip_code_prefix]) > 1, 'seller_zip_code_prefix', NULL),
        if(count(DISTINCT [seller_city]) > 1, 'seller_city', NULL),
        if(count(DISTINCT [seller_state]) > 1, 'seller_state', NULL)
    ) AS differing_columns
FROM raw_sellers t WHERE seller_id IS NOT NULL GROUP BY ALL HAVING count(*) > 1
