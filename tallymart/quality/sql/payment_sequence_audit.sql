WITH marked AS (
    SELECT order_id, if(payment_sequential >= 1, payment_sequential, NULL) AS number,
        count(*) OVER (PARTITION BY order_id, payment_sequential) > 1 AS is_reused,
        EXISTS (
            FROM clean_payments e
            WHERE e.order_id = p.order_id AND e.payment_sequential >= 1 AND e.payment_sequential < p.payment_sequential
                AND e.payment_value = p.payment_value AND e.payment_type IS NOT DISTINCT FROM p.payment_type
        ) AS is_double
    FROM clean_payments p
)
SELECT order_id, count(*) AS payment_count, coalesce(max(number), 0) - count(DISTINCT number) AS missing_numbers,
    count(DISTINCT number) FILTER (is_reused) AS reused_numbers, count(*) FILTER (is_double) AS double_charges
FROM marked
GROUP BY order_id
HAVING missing_numbers > 0 OR reused_numbers > 0 OR double_charges > 0
