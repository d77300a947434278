WITH versions AS (
    FROM order_versions
    QUALIFY row_number() OVER (
        PARTITION BY order_id, exported_at
        ORDER BY customer_id, order_status, order_purchase_timestamp, order_approved_at,
            order_delivered_carrier_date, order_delivered_customer_date, order_estimated_delivery_date
    ) = 1
), starts AS (
    FROM versions
    WINDOW w AS (PARTITION BY order_id ORDER BY exported_at NULLS FIRST)
    QUALIFY row_number() OVER w = 1 OR order_status IS DISTINCT FROM lag(order_status) OVER w
)
SELECT order_id, (row_number() OVER w)::INT AS version, order_status, exported_at AS valid_from,
    lead(exported_at) OVER w AS valid_to, valid_to IS NULL AS is_current
FROM starts
WINDOW w AS (PARTITION BY order_id ORDER BY exported_at NULLS FIRST)
