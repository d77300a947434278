WITH ranked AS (
    -- Of identical versions, the one from the earliest drop ranks first.
    SELECT order_id, drop_date, row_number() OVER (
        PARTITION BY order_id
        ORDER BY exported_at DESC NULLS LAST, customer_id, order_status, order_purchase_timestamp, order_approved_at,
            order_delivered_carrier_date, order_delivered_customer_date, order_estimated_delivery_date, drop_date
    ) AS place
    FROM order_versions
), outcomes (table_name, drop_date, outcome) AS (
    SELECT 'raw_order_updates', drop_date, if(col0 IS NULL, 'null_key', 'header')
    FROM raw_order_updates
    WHERE col0 IS NULL OR col0 = 'order_id'
    UNION ALL
    SELECT 'raw_order_updates', drop_date,
        CASE WHEN place > min(place) OVER so_far THEN 'superseded'
            WHEN rank() OVER so_far = 1 THEN 'inserted' ELSE 'updated' END
    FROM ranked
    WINDOW so_far AS (PARTITION BY order_id ORDER BY drop_date NULLS FIRST)
    UNION ALL
    SELECT 'payment_file_lines', drop_date,
        CASE WHEN NOT is_valid THEN 'malformed' WHEN order_id IS NULL THEN 'null_key'
            WHEN value IS NULL OR value <= 0 THEN 'bad_amount'
            WHEN row_number() OVER copies = 1 THEN 'inserted' ELSE 'sent_again' END
    FROM (
        SELECT *, try_cast(payment_value::VARCHAR AS DECIMAL(14, 2)) AS value
        FROM (FROM clean_payments UNION ALL BY NAME FROM ingest_payment_csv)
    )
    WINDOW copies AS (
        PARTITION BY order_id, payment_sequential, payment_type, payment_installments, value
        ORDER BY drop_date NULLS FIRST
    )
)
SELECT table_name, drop_date, outcome, count(*) AS row_count FROM outcomes WHERE drop_date IS NOT NULL GROUP BY ALL
