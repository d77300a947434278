SELECT *
FROM (
    SELECT seller_id, seller_zip_code_prefix AS zip, lower(trim(seller_city, ' ')) AS city,
        upper(trim(seller_state, ' ')) AS state
    FROM raw_sellers
    WHERE seller_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY seller_id ORDER BY zip, city, state) = 1
) AS survivors (seller_id, seller_zip_code_prefix, seller_city, seller_state)
WHERE seller_state IN (FROM state_codes)
