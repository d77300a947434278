SELECT order_id, paid::DOUBLE AS calculated_total_payments FROM order_balances WHERE paid > 0
