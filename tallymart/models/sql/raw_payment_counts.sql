SELECT order_id, count(*) AS payment_count FROM raw_order_payments WHERE order_id IS NOT NULL GROUP BY ALL
