WITH sales AS (
    SELECT customer_state, order_purchase_timestamp::DATE AS sale_date, order_id,
        order_paid_total::DECIMAL(18, 2) AS paid
    FROM order_facts_strict
    WHERE customer_state IS NOT NULL AND order_purchase_timestamp < TIMESTAMP '2025-10-01'
), calendar AS (
    SELECT customer_state, unnest(range(min(sale_date), DATE '2025-10-01', INTERVAL 1 DAY))::DATE AS sale_date
    FROM sales
    GROUP BY customer_state
), daily AS (
    SELECT customer_state, sale_date, count(order_id) AS order_count, coalesce(sum(paid), 0) AS paid
    FROM calendar
    LEFT JOIN sales USING (customer_state, sale_date)
    GROUP BY ALL
)
SELECT customer_state, sale_date, order_count, paid::DOUBLE AS revenue,
    (sum(paid) OVER (w ROWS 6 PRECEDING))::DOUBLE AS revenue_7d, (sum(paid) OVER w)::DOUBLE AS revenue_to_date
FROM daily
WINDOW w AS (PARTITION BY customer_state ORDER BY sale_date)
