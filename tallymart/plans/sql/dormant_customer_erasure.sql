WITH dormant AS (
    SELECT customer_unique_id AS person, true AS erased
    FROM raw_customers JOIN clean_orders USING (customer_id)
    GROUP BY ALL
    HAVING max(order_purchase_timestamp) < TIMESTAMP '2024-10-01'
), stored (table_name, present, person) AS (
    SELECT 'customers', true, customer_unique_id FROM clean_customers
    UNION ALL SELECT 'customer_summary_table', true, customer_unique_id FROM customer_summary
    UNION ALL SELECT 'order_facts_table', true, customer_unique_id FROM order_facts
    UNION ALL SELECT 'order_line_item_facts_table', true, customer_unique_id FROM order_line_item_facts
)
SELECT table_name, count(erased) AS erased_rows,
    count(present) FILTER (erased IS NULL OR table_name LIKE 'order%') AS row_count,
    count(DISTINCT person) FILTER (erased IS NULL) AS person_count
FROM unnest(['customers', 'customer_summary_table', 'order_facts_table', 'order_line_item_facts_table']) t (table_name)
LEFT JOIN stored USING (table_name)
LEFT JOIN dormant USING (person)
GROUP BY table_name
