-- Every run is worked out from nothing, with the orders and payments known by then.
WITH runs AS (
    SELECT TIMESTAMP '2025-10-01' AS run, NULL::DATE AS through
    UNION SELECT drop_date + INTERVAL 1 DAY, drop_date
    FROM (SELECT drop_date FROM raw_order_updates UNION SELECT drop_date FROM payment_file_lines)
    WHERE drop_date >= DATE '2025-10-01'
), known AS (
    SELECT run, order_id, order_status
    FROM runs
    JOIN order_versions ON drop_date IS NULL OR drop_date <= through
    QUALIFY row_number() OVER (
        PARTITION BY run, order_id
        ORDER BY exported_at DESC NULLS LAST, customer_id, order_status, order_purchase_timestamp, order_approved_at,
            order_delivered_carrier_date, order_delivered_customer_date, order_estimated_delivery_date
    ) = 1
), received AS (
    SELECT run, order_id, payment_value::DECIMAL(18, 2) AS value
    FROM runs
    JOIN payments_merge ON first_drop_date IS NULL OR first_drop_date <= through
), found (run, issue_type) AS (
    SELECT run, 'orphaned_orders' FROM known ANTI JOIN clean_order_items USING (order_id)
    UNION ALL SELECT run, 'orphaned_payments' FROM received ANTI JOIN known USING (run, order_id)
    UNION ALL SELECT run, 'orphaned_order_items' FROM (FROM clean_order_items, runs)
        ANTI JOIN known USING (run, order_id)
    UNION ALL SELECT run, 'invalid_product_references' FROM invalid_product_refs, runs
    UNION ALL SELECT run, 'payment_mismatches' FROM received JOIN order_balances USING (order_id)
        GROUP BY run, order_id, owed HAVING abs(sum(value) - owed) > 0.01
    UNION ALL SELECT run, 'cancelled_but_paid' FROM known SEMI JOIN received USING (run, order_id)
        WHERE order_status = 'cancelled'
)
SELECT run AS job_run_timestamp, issue_type, count(found.run) AS count,
    count(found.run) - lag(count(found.run)) OVER (PARTITION BY issue_type ORDER BY run) AS count_change
FROM (SELECT run, issue_type FROM issues_log, runs)
LEFT JOIN found USING (run, issue_type)
GROUP BY run, issue_type
