SELECT customer_id, customer_unique_id, (DATE '2025-10-01' - last_order_date::DATE)::INT AS recency_days,
    total_orders, total_lifetime_value,
    (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS recency_score,
    (1 + 5 * (rank() OVER (ORDER BY total_orders) - 1) // count(*) OVER ())::INT AS frequency_score,
    (1 + 5 * (rank() OVER (ORDER BY total_lifetime_value) - 1) // count(*) OVER ())::INT AS monetary_score
FROM customer_summary
WHERE last_order_date IS NOT NULL
