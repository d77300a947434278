SELECT order_id, owed::DOUBLE AS calculated_total_oi FROM order_balances WHERE units > 0
