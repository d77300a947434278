-- An order counts once for each of its products and their English categories.
WITH sales AS (
    SELECT DISTINCT product_id, product_category_name_english, order_id, customer_id,
        order_purchase_timestamp AS sold_at, order_calculated_total AS owed, order_paid_total AS paid
    FROM order_line_item_facts
)
SELECT product_id, product_category_name_english, count(*) AS number_of_orders,
    count(DISTINCT customer_id) AS number_of_customers, min(sold_at) AS first_sale_date, max(sold_at) AS last_sale_date,
    owed AS total_revenue_expected, paid AS total_actual_revenue,
    owed / count(*) AS expected_revenue_per_product, paid / count(*) AS actual_revenue_per_product
FROM sales
GROUP BY product_id, product_category_name_english, owed, paid
