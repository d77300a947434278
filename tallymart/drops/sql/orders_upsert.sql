SELECT * EXCLUDE (drop_date)
FROM order_versions
QUALIFY row_number() OVER (
    PARTITION BY order_id
    ORDER BY exported_at DESC NULLS LAST, customer_id, order_status, order_purchase_timestamp, order_approved_at,
        order_delivered_carrier_date, order_delivered_customer_date, order_estimated_delivery_date
) = 1
