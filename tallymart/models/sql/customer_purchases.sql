-- Which customer bought which product, before the recommendations' cut-off and from then on.
SELECT DISTINCT customer_id, product_id, order_purchase_timestamp < '2025-07-01' AS is_past
FROM clean_orders
JOIN clean_order_items USING (order_id)
WHERE customer_id IS NOT NULL AND product_id IS NOT NULL AND is_past IS NOT NULL
