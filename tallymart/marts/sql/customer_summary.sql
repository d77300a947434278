SELECT customer_id, customer_unique_id, customer_city, customer_state,
    min(order_purchase_timestamp) AS first_order_date, max(order_purchase_timestamp) AS last_order_date,
    count(*) AS total_orders, coalesce(sum(order_paid_total::DECIMAL(18, 2)), 0)::DOUBLE AS total_lifetime_value,
    total_lifetime_value / total_orders AS avg_order_value,
    (last_order_date::DATE - first_order_date::DATE)::INT AS days_as_customer,
    days_as_customer / nullif(total_orders - 1, 0) AS avg_days_between_orders,
    if(total_orders = 1, 'new', if(last_order_date < DATE '2025-10-01' - 90, 'inactive', 'regular')) AS customer_status
FROM order_facts
GROUP BY 1, 2, 3, 4
