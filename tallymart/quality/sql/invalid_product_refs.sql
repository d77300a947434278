FROM clean_order_items ANTI JOIN clean_products USING (product_id)
