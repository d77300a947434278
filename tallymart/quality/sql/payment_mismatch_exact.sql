SELECT order_id, owed::DOUBLE AS items_total, received::DOUBLE AS payments_total
FROM order_balances
JOIN (
    SELECT order_id, sum(try_cast(payment_value::VARCHAR AS DECIMAL(14, 2))) AS received
    FROM raw_order_payments
    GROUP BY ALL
) USING (order_id)
WHERE owed <> received
