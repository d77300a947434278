-- Per order id: exact totals, and item counts that are null without items.
SELECT *
FROM (
    SELECT order_id, sum(total_price) AS owed, count(*) AS units, count(DISTINCT product_id) AS products
    FROM exact_items WHERE order_id IS NOT NULL GROUP BY ALL
)
FULL JOIN (SELECT order_id, sum(payment_value) AS paid FROM exact_payments GROUP BY ALL) USING (order_id)
