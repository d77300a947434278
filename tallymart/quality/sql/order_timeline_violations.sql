WITH steps AS (
    SELECT order_id, unnest([1, 2, 3, 4]) AS place, unnest(['purchase', 'approval', 'carrier', 'delivery']) AS step,
        unnest(
            [order_purchase_timestamp, order_approved_at, order_delivered_carrier_date, order_delivered_customer_date]
        ) AS moment
    FROM clean_orders
)
SELECT order_id, a.step AS earlier_step, b.step AS later_step, date_diff('second', b.moment, a.moment) AS seconds_early
FROM steps a
JOIN steps b USING (order_id)
WHERE a.place < b.place AND b.moment < a.moment
