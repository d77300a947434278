WITH dropped AS (
    SELECT order_id, payment_sequential, payment_type, payment_installments,
        try_cast(payment_value::VARCHAR AS DECIMAL(14, 2))::DOUBLE AS payment_value, drop_date
    FROM ingest_payment_csv
)
SELECT * EXCLUDE (drop_date), first(drop_date ORDER BY drop_date NULLS FIRST) AS first_drop_date
FROM (FROM clean_payments UNION ALL BY NAME FROM dropped WHERE order_id IS NOT NULL AND payment_value > 0)
GROUP BY ALL
