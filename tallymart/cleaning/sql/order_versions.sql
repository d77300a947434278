-- Every typed order row of the export and of the drops. Those of the export have no drop_date.
SELECT col0 AS order_id, col1 AS customer_id, lower(replace(col2, ' ', '')) AS order_status,
    times[1] AS order_purchase_timestamp, times[2] AS order_approved_at, times[3] AS order_delivered_carrier_date,
    times[4] AS order_delivered_customer_date, times[5] AS order_estimated_delivery_date, exported_at, drop_date
FROM (
    SELECT *, [
        CASE WHEN t SIMILAR TO '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d' AND t >= '0001'
            THEN try_strptime(t, '%Y-%m-%d %H:%M:%S') END
        FOR t IN [col3, col4, col5, col6, col7]
    ] AS times
    FROM (FROM raw_orders UNION ALL BY NAME FROM raw_order_updates)
)
WHERE col0 <> 'order_id'
