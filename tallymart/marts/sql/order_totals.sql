SELECT order_id, owed::DOUBLE AS calculated_total_oi, paid::DOUBLE AS calculated_total_payments FROM order_balances
