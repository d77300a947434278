SELECT order_id, owed::DOUBLE AS calculated_total_oi, paid::DOUBLE AS calculated_total_payments,
    abs(owed - paid)::DOUBLE AS difference
FROM (SELECT order_id, coalesce(owed, 0) AS owed, coalesce(paid, 0) AS paid FROM order_balances)
WHERE abs(owed - paid) > 0.01
