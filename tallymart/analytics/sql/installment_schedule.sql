WITH parts AS (
    SELECT payment_type, order_purchase_timestamp, (payment_value * 100)::BIGINT AS cents,
        if(payment_installments BETWEEN 1 AND 120, payment_installments, 1) AS n, unnest(range(n)) AS k
    FROM exact_payments
    JOIN clean_orders USING (order_id)
    WHERE order_purchase_timestamp IS NOT NULL
)
SELECT (date_trunc('month', order_purchase_timestamp) + to_months(k::INT))::DATE AS due_month, payment_type,
    count(*) AS installment_count, sum(cents // n + if(k = 0, cents % n, 0)) / 100 AS amount_due
FROM parts
GROUP BY ALL
