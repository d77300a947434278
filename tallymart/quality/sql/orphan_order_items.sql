FROM clean_order_items ANTI JOIN clean_orders USING (order_id)
