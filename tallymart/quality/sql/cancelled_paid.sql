FROM clean_orders SEMI JOIN clean_payments USING (order_id) WHERE order_status = 'cancelled'
