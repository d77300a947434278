SELECT order_id, order_item_id, product_id, seller_id, shipping_limit_date, i.price::DOUBLE AS price,
    i.freight_value::DOUBLE AS freight_value, (i.price + i.freight_value)::DOUBLE AS total_price,
    product_category_name_english
FROM typed_items i
JOIN clean_products USING (product_id)
WHERE i.price <= 0
