WITH purchases AS (
    SELECT customer_unique_id AS person, date_trunc('month', order_purchase_timestamp)::DATE AS bought,
        min(bought) OVER (PARTITION BY person) AS cohort_month
    FROM clean_orders
    JOIN clean_customers_strict USING (customer_id)
    WHERE order_purchase_timestamp IS NOT NULL AND customer_unique_id IS NOT NULL
)
SELECT cohort_month, date_diff('month', cohort_month, bought)::INT AS months_since,
    count(DISTINCT person) AS active_persons, cohort_size, active_persons / cohort_size AS retention
FROM purchases
JOIN (SELECT cohort_month, count(DISTINCT person) AS cohort_size FROM purchases GROUP BY ALL) USING (cohort_month)
GROUP BY cohort_month, months_since, cohort_size
