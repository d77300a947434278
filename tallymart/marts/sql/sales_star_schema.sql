SELECT order_id, coalesce(p.key, 0) AS product_key, coalesce(s.key, 0) AS seller_key, coalesce(c.key, 0) AS customer_key,
    coalesce(strftime(order_purchase_timestamp, '%Y%m%d')::INTEGER, 0) AS date_key, count(*) AS units,
    sum(price)::DOUBLE AS sales_total, coalesce(sum(freight_value), 0)::DOUBLE AS freight_total
FROM exact_items
LEFT JOIN clean_orders USING (order_id)
LEFT JOIN (SELECT DISTINCT product_id, dense_rank() OVER (ORDER BY product_id) AS key FROM clean_products) p
    USING (product_id)
LEFT JOIN (SELECT seller_id, rank() OVER (ORDER BY seller_id) AS key FROM clean_sellers) s USING (seller_id)
LEFT JOIN (SELECT customer_id, rank() OVER (ORDER BY customer_id) AS key FROM clean_customers_strict) c
    USING (customer_id)
GROUP BY ALL
