SELECT order_id, customer_id,
    CASE WHEN customer_id IS NULL THEN 'null_customer'
        WHEN NOT EXISTS (FROM raw_customers c WHERE c.customer_id = o.customer_id) THEN 'unknown_customer'
        WHEN NOT EXISTS (FROM clean_customers c WHERE c.customer_id = o.customer_id) THEN 'customer_cleaned_away'
        WHEN units IS NULL THEN 'no_items'
        ELSE 'no_payments' END AS reason,
    coalesce(paid, 0)::DOUBLE AS paid_total
FROM clean_orders o
LEFT JOIN order_balances USING (order_id)
ANTI JOIN order_facts USING (order_id)
