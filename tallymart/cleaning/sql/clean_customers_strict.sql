SELECT *
FROM (
    SELECT customer_id, customer_unique_id, coalesce(customer_zip_code_prefix, 0) AS customer_zip_code_prefix,
        lower(regexp_replace(customer_city, '^ +| +$', '', 'g')) AS customer_city,
        upper(trim(customer_state, ' ')) AS customer_state
    FROM raw_customers
)
WHERE customer_id IS NOT NULL
    AND customer_state IN (FROM state_codes)
QUALIFY row_number() OVER (
    PARTITION BY customer_id ORDER BY customer_unique_id, customer_zip_code_prefix, customer_city, customer_state
) = 1
