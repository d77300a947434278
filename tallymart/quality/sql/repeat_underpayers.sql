WITH placed AS (
    SELECT *, count(*) OVER (PARTITION BY customer_unique_id) AS order_count,
        row_number() OVER (PARTITION BY customer_unique_id ORDER BY order_purchase_timestamp, order_id) AS place
    FROM order_facts_strict
    WHERE customer_unique_id IS NOT NULL
), underpaid AS (
    SELECT *, place - row_number() OVER (PARTITION BY customer_unique_id ORDER BY place) AS streak
    FROM placed
    WHERE payment_status = 'underpaid'
)
SELECT customer_unique_id, order_count, count(*) AS underpaid_orders,
    sum(order_calculated_total::DECIMAL(18, 2) - order_paid_total::DECIMAL(18, 2))::DOUBLE AS shortfall,
    list_max(map_values(histogram(streak)))::BIGINT AS longest_streak
FROM underpaid
GROUP BY ALL
HAVING count(*) >= 2
