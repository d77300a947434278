SELECT seller_id, seller_state, count(order_id) AS units, count(DISTINCT order_id) AS order_count,
    count(DISTINCT product_id) AS product_count, coalesce(sum(price), 0)::DOUBLE AS sales_total,
    coalesce(sum(freight_value), 0)::DOUBLE AS freight_total,
    avg((order_delivered_carrier_date > shipping_limit_date)::INT) AS late_share
FROM clean_sellers
LEFT JOIN (FROM exact_items JOIN clean_orders USING (order_id)) USING (seller_id)
GROUP BY ALL
