SELECT customer_id, count(*) FILTER (order_purchase_timestamp < '2025-07-03') AS prior_orders,
    count(*) FILTER (order_purchase_timestamp < '2025-10-01') = prior_orders AS went_inactive
FROM clean_orders
WHERE customer_id IS NOT NULL
GROUP BY customer_id
HAVING prior_orders > 0
