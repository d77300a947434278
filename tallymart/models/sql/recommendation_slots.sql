-- Ten positions per customer, or as many as there are products left to recommend.
WITH past AS (FROM customer_purchases WHERE is_past)
SELECT customer_id, unnest(range(least(10, (SELECT count(DISTINCT product_id) FROM past) - count(*)))) + 1 AS position
FROM past
GROUP BY customer_id
