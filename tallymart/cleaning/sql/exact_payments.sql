-- The clean payments, with their value as an exact decimal.
SELECT DISTINCT *
FROM (SELECT * REPLACE (try_cast(payment_value::VARCHAR AS DECIMAL(14, 2)) AS payment_value) FROM raw_order_payments)
WHERE order_id IS NOT NULL AND payment_value > 0
