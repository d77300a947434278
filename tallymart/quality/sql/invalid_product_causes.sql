SELECT product_id,
    CASE WHEN product_id IS NULL THEN 'null_id'
        WHEN product_id IN (SELECT product_id FROM raw_products WHERE product_category_name IS NOT NULL)
            THEN 'untranslated'
        WHEN product_id IN (SELECT product_id FROM raw_products) THEN 'no_category'
        ELSE 'unknown_product' END AS cause,
    count(*) AS item_count, count(DISTINCT order_id) AS order_count,
    coalesce(sum(total_price::DECIMAL(18, 2)), 0)::DOUBLE AS sales_total
FROM invalid_product_refs
GROUP BY product_id
