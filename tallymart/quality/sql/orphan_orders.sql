FROM clean_orders ANTI JOIN clean_order_items USING (order_id)
