SELECT order_id, order_item_id, product_id, seller_id, freight_value
FROM clean_order_items
WHERE freight_value IS NULL OR shipping_limit_date >= '2025-07-01'
