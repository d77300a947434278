SELECT category, date_trunc('week', order_purchase_timestamp)::DATE AS week_start, count(*) AS units
FROM clean_order_items
JOIN clean_orders USING (order_id)
JOIN product_categories USING (product_id)
GROUP BY ALL
