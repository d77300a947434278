SELECT coalesce(m, 'all') AS purchase_month, coalesce(s, 'all') AS customer_state, coalesce(p, 'all') AS payment_status,
    count(*) AS order_count, count(DISTINCT customer_unique_id) AS person_count,
    coalesce(sum(order_calculated_total::DECIMAL(18, 2)), 0)::DOUBLE AS owed_total,
    coalesce(sum(order_paid_total::DECIMAL(18, 2)), 0)::DOUBLE AS paid_total
FROM (
    SELECT *, coalesce(strftime(order_purchase_timestamp, '%Y-%m'), 'unknown') AS m,
        coalesce(customer_state, 'unknown') AS s, coalesce(payment_status, 'unknown') AS p
    FROM order_facts_strict
)
GROUP BY CUBE (m, s, p)
HAVING count(*) > 0
