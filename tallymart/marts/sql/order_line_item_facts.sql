SELECT DISTINCT order_id, customer_id, customer_unique_id, customer_city, customer_state, order_status,
    order_purchase_timestamp, order_delivered_customer_date, product_id, product_category_name,
    product_category_name_english, order_calculated_total, order_paid_total, year, month
FROM order_facts
JOIN clean_order_items USING (order_id)
JOIN clean_products USING (product_id)
