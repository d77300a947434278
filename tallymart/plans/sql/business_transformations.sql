SELECT 'clean' AS layer, 'order_facts_table' AS table_name, count(*) AS row_count FROM order_facts
UNION ALL SELECT 'clean', 'order_line_item_facts_table', count(*) FROM order_line_item_facts
UNION ALL SELECT 'clean', 'customer_summary_table', count(*) FROM customer_summary
UNION ALL SELECT 'clean', 'product_performance_table', count(*) FROM product_performance
UNION ALL SELECT 'inconsistencies', 'orphaned_orders_oi', count(*) FROM orphan_orders
UNION ALL SELECT 'inconsistencies', 'orphaned_oi_orders', count(*) FROM orphan_order_items
UNION ALL SELECT 'inconsistencies', 'orphaned_oi_products', count(*) FROM invalid_product_refs
UNION ALL SELECT 'inconsistencies', 'orphaned_payments_orders', count(*) FROM orphan_payments
UNION ALL SELECT 'inconsistencies', 'inconsistent_payments', count(*) FROM payment_mismatch
UNION ALL SELECT 'inconsistencies', 'delivered_no_payments', count(*) FROM delivered_unpaid
UNION ALL SELECT 'inconsistencies', 'cancelled_with_payments', count(*) FROM cancelled_paid
UNION ALL SELECT 'inconsistencies', 'data_quality_summary_table', count(*) FROM dq_summary
UNION ALL SELECT 'inconsistencies', 'issues_log_table', count(*) FROM issues_log
