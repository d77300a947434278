-- Every raw item, with its amounts as exact decimals.
SELECT order_id, order_item_id::VARCHAR AS order_item_id, product_id, seller_id,
    CASE WHEN t SIMILAR TO '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d' AND t >= '0001'
        THEN try_strptime(t, '%Y-%m-%d %H:%M:%S') END AS shipping_limit_date,
    try_cast(price::VARCHAR AS DECIMAL(14, 2)) AS price,
    try_cast(freight_value::VARCHAR AS DECIMAL(14, 2)) AS freight_value
FROM (SELECT * RENAME (shipping_limit_date AS t) FROM raw_order_items)
