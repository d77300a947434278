SELECT customer_id, customer_unique_id FROM customer_summary WHERE last_order_date IS NOT NULL
