SELECT coalesce(o.order_id, n.order_id) AS order_id,
    coalesce(o.customer_unique_id, n.customer_unique_id) AS customer_unique_id,
    CASE WHEN o.order_id IS NULL THEN 'inserted' WHEN n.order_id IS NULL THEN 'deleted' ELSE 'updated' END AS change,
    CASE WHEN change = 'updated' THEN concat_ws(
        ',',
        if(o.customer_id IS DISTINCT FROM n.customer_id, 'customer_id', NULL),
        if(o.customer_city IS DISTINCT FROM n.customer_city, 'customer_city', NULL),
        if(o.customer_state IS DISTINCT FROM n.customer_state, 'customer_state', NULL),
        if(o.order_status IS DISTINCT FROM n.order_status, 'order_status', NULL),
        if(o.order_purchase_timestamp IS DISTINCT FROM n.order_purchase_timestamp, 'order_purchase_timestamp', NULL),
        if(
            o.order_delivered_customer_date IS DISTINCT FROM n.order_delivered_customer_date,
            'order_delivered_customer_date', NULL
        ),
        if(o.order_calculated_total IS DISTINCT FROM n.order_calculated_total, 'order_calculated_total', NULL),
        if(o.order_paid_total IS DISTINCT FROM n.order_paid_total, 'order_paid_total', NULL),
        if(o.payment_status IS DISTINCT FROM n.payment_status, 'payment_status', NULL),
        if(o.total_items_count IS DISTINCT FROM n.total_items_count, 'total_items_count', NULL),
        if(o.unique_products_count IS DISTINCT FROM n.unique_products_count, 'unique_products_count', NULL),
        if(o.days_to_delivery IS DISTINCT FROM n.days_to_delivery, 'days_to_delivery', NULL)
    ) END AS changed_columns
FROM order_facts o
FULL JOIN order_facts_refresh n
    ON o.order_id = n.order_id AND o.customer_unique_id IS NOT DISTINCT FROM n.customer_unique_id
WHERE changed_columns IS DISTINCT FROM ''
