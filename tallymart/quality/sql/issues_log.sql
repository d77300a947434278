SELECT issues.*, job_run_timestamp
FROM dq_summary, LATERAL (VALUES
    ('orphaned_orders', 'Orders exist without corresponding order items', orphaned_orders_count),
    ('orphaned_payments', 'Payments reference orders that don''t exist', orphaned_payments_count),
    ('orphaned_order_items', 'Order items reference orders that don''t exist', orphaned_order_items_count),
    ('invalid_product_references', 'Order items reference products that don''t exist',
        invalid_product_references_count),
    ('payment_mismatches', 'Calculated order total differs from paid amount', payment_mismatch_count),
    ('delivered_but_unpaid', 'Delivered orders with no payments', delivered_but_unpaid_count),
    ('cancelled_but_paid', 'Cancelled orders with payments', cancelled_but_paid_count)
) AS issues (issue_type, issue_description, count)
