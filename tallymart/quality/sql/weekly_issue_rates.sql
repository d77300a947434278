WITH reported AS (
    SELECT 'orphan_orders' AS issue, order_id FROM orphan_orders
    UNION ALL SELECT 'payment_mismatch', order_id FROM payment_mismatch
    UNION ALL SELECT 'delivered_unpaid_strict', order_id FROM delivered_unpaid_strict
    UNION ALL SELECT 'cancelled_paid', order_id FROM cancelled_paid
), weekly AS (
    SELECT issue, week_start, count(*) AS order_count, count(r.order_id) AS affected_orders
    FROM (
        SELECT order_id, date_trunc('week', order_purchase_timestamp)::DATE AS week_start,
            unnest(['orphan_orders', 'payment_mismatch', 'delivered_unpaid_strict', 'cancelled_paid']) AS issue
        FROM clean_orders
        WHERE order_purchase_timestamp IS NOT NULL
    )
    LEFT JOIN reported r USING (issue, order_id)
    GROUP BY ALL
)
SELECT w.*, affected_orders / order_count AS rate, affected_before / orders_before AS baseline_rate,
    ((affected_orders - 1) / order_count
        > usual + 3 * sqrt(usual * (1 - usual) * (1 / order_count + 1 / orders_before))) IS TRUE AS is_alarm
FROM weekly w, LATERAL (
    SELECT sum(e.affected_orders) AS affected_before, sum(e.order_count) AS orders_before,
        (affected_before + 1) / (orders_before + 2) AS usual
    FROM weekly e
    WHERE e.issue = w.issue AND w.week_start - e.week_start BETWEEN 7 AND 56
)
