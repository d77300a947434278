SELECT * REPLACE (price::DOUBLE AS price, freight_value::DOUBLE AS freight_value)
FROM typed_items
JOIN clean_products USING (product_id)
