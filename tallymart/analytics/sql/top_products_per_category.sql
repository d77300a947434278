SELECT date_trunc('month', order_purchase_timestamp)::DATE AS purchase_month, category,
    (row_number() OVER (PARTITION BY purchase_month, category ORDER BY sum(price) DESC, product_id))::INT AS position,
    product_id, count(*) AS units, sum(price)::DOUBLE AS sales_total
FROM exact_items
JOIN clean_orders USING (order_id)
JOIN product_categories USING (product_id)
WHERE order_purchase_timestamp IS NOT NULL
GROUP BY purchase_month, category, product_id
QUALIFY position <= 5
