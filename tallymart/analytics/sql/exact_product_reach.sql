SELECT product_id, count(*) AS units, count(DISTINCT order_id) AS orders, count(DISTINCT customer_id) AS buyers
FROM clean_order_items
JOIN clean_orders USING (order_id)
WHERE product_id IS NOT NULL
GROUP BY ALL
