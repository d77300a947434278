WITH live AS (
    SELECT order_id, order_purchase_timestamp::DATE AS opened, order_estimated_delivery_date::DATE AS promised,
        coalesce(order_delivered_customer_date::DATE, DATE '9999-12-31') AS closed, owed
    FROM clean_orders
    LEFT JOIN order_balances USING (order_id)
    WHERE order_purchase_timestamp IS NOT NULL
        AND coalesce(order_status, '') NOT IN ('cancelled', 'canceled', 'unavailable')
)
SELECT backlog_date, count(order_id) AS open_orders, coalesce(sum(owed), 0)::DOUBLE AS open_value,
    count(*) FILTER (promised < backlog_date) AS overdue_orders
FROM (SELECT unnest(range(min(opened), DATE '2025-10-01', INTERVAL 1 DAY))::DATE AS backlog_date FROM live)
LEFT JOIN live ON opened <= backlog_date AND backlog_date < closed
GROUP BY ALL
