SELECT DISTINCT product_id, category AS known_category
FROM raw_products
LEFT JOIN product_categories USING (product_id)
WHERE product_id IS NOT NULL AND (category IS NULL OR product_id[1] IN ('0', '1', '2'))
