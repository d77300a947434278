SELECT (SELECT count(*) FROM clean_orders) AS total_orders_processed,
    (SELECT count(*) FROM clean_order_items) AS total_order_items_processed,
    (SELECT count(*) FROM clean_payments) AS total_payments_processed,
    (SELECT count(*) FROM orphan_orders) AS orphaned_orders_count,
    (SELECT count(*) FROM orphan_order_items) AS orphaned_order_items_count,
    (SELECT count(*) FROM invalid_product_refs) AS invalid_product_references_count,
    (SELECT count(*) FROM orphan_payments) AS orphaned_payments_count,
    (SELECT count(*) FROM payment_mismatch) AS payment_mismatch_count,
    (SELECT count(*) FROM order_facts WHERE payment_status = 'unpaid') AS unpaid_orders_count,
    (SELECT count(*) FROM order_facts WHERE payment_status = 'overpaid') AS overpaid_orders_count,
    (SELECT count(*) FROM order_facts WHERE payment_status = 'underpaid') AS underpaid_orders_count,
    (SELECT count(*) FROM delivered_unpaid) AS delivered_but_unpaid_count,
    (SELECT count(*) FROM cancelled_paid) AS cancelled_but_paid_count,
    TIMESTAMP '2025-10-01' AS job_run_timestamp
