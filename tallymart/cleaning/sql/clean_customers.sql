SELECT *
FROM (
    SELECT customer_id, customer_unique_id, coalesce(customer_zip_code_prefix, 0) AS zip,
        lower(regexp_replace(customer_city, '^ +| +$', '', 'g')) AS city, upper(customer_state) AS state
    FROM raw_customers
    QUALIFY row_number() OVER (PARTITION BY customer_unique_id ORDER BY customer_id, zip, city, state) = 1
) AS survivors (customer_id, customer_unique_id, customer_zip_code_prefix, customer_city, customer_state)
WHERE customer_state IN (FROM state_codes)
