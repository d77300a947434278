FROM clean_payments ANTI JOIN clean_orders USING (order_id)
