FROM clean_orders
WHERE order_status = 'delivered'
    AND order_id IN (SELECT order_id FROM clean_payments GROUP BY ALL HAVING count(payment_value) = 0)
