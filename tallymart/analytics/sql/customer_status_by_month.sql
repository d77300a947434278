WITH known AS (
    SELECT customer_id, customer_unique_id, order_purchase_timestamp::DATE AS bought,
        unnest(
            generate_series(date_trunc('month', bought) + INTERVAL 1 MONTH, DATE '2025-10-01', INTERVAL 1 MONTH)
        )::DATE AS as_of_date
    FROM order_facts
), statuses AS (
    SELECT customer_id, customer_unique_id, as_of_date,
        if(count(*) = 1, 'new', if(as_of_date - max(bought) > 90, 'inactive', 'regular')) AS customer_status
    FROM known
    GROUP BY customer_id, customer_unique_id, as_of_date
)
SELECT as_of_date, previous_status, customer_status, count(*) AS customer_count
FROM (
    SELECT *, lag(customer_status, 1, 'none') OVER w AS previous_status
    FROM statuses
    WINDOW w AS (PARTITION BY customer_id, customer_unique_id ORDER BY as_of_date)
)
GROUP BY ALL
