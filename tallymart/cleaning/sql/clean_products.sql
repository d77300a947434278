SELECT
    p.* RENAME (product_name_lenght AS product_name_length, product_description_lenght AS product_description_length),
    t.col1 AS product_category_name_english,
    try((product_length_cm::HUGEINT * product_height_cm * product_width_cm)::BIGINT) AS product_dimension_cm3
FROM raw_products p
JOIN raw_category_translation t ON t.col0 = p.product_category_name
WHERE product_id IS NOT NULL
