SELECT product_id, category AS product_category_name_english, count(*) AS units,
    count(DISTINCT order_id) AS number_of_orders, count(DISTINCT customer_id) AS number_of_customers,
    min(order_purchase_timestamp) AS first_sale_date, max(order_purchase_timestamp) AS last_sale_date,
    coalesce(sum(total_price), 0)::DOUBLE AS expected_revenue,
    coalesce(sum(total_price::DOUBLE * paid / nullif(owed, 0)), 0) AS actual_revenue
FROM exact_items
JOIN clean_orders USING (order_id)
JOIN order_balances USING (order_id)
JOIN product_categories USING (product_id)
GROUP BY ALL
