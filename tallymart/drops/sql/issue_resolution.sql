WITH earlier (issue, order_id) AS (
    SELECT 'orphan_orders', order_id FROM orphan_orders
    UNION SELECT 'orphan_order_items', order_id FROM orphan_order_items
    UNION SELECT 'orphan_payments', order_id FROM orphan_payments
    UNION SELECT 'payment_mismatch', order_id FROM payment_mismatch
    UNION SELECT 'delivered_unpaid_strict', order_id FROM delivered_unpaid_strict
    UNION SELECT 'cancelled_paid', order_id FROM cancelled_paid
), later (issue, order_id) AS (
    SELECT 'orphan_orders', order_id FROM orders_upsert ANTI JOIN clean_order_items USING (order_id)
    UNION SELECT 'orphan_order_items', order_id FROM clean_order_items ANTI JOIN orders_upsert USING (order_id)
    UNION SELECT 'orphan_payments', order_id FROM payments_merge ANTI JOIN orders_upsert USING (order_id)
    UNION SELECT 'payment_mismatch', order_id FROM payments_merge JOIN order_balances USING (order_id)
        GROUP BY order_id, owed HAVING abs(sum(payment_value::DECIMAL(18, 2)) - owed) > 0.01
    UNION SELECT 'delivered_unpaid_strict', order_id FROM orders_upsert ANTI JOIN payments_merge USING (order_id)
        WHERE order_status = 'delivered'
    UNION SELECT 'cancelled_paid', order_id FROM orders_upsert SEMI JOIN payments_merge USING (order_id)
        WHERE order_status = 'cancelled'
)
SELECT issue, order_id, if(later.issue IS NULL, 'resolved', if(earlier.issue IS NULL, 'new', 'open')) AS state
FROM earlier
FULL JOIN later USING (issue, order_id)
WHERE order_id IS NOT NULL
