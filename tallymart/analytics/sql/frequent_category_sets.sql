WITH RECURSIVE members AS MATERIALIZED (
    SELECT DISTINCT order_id, category
    FROM clean_order_items
    JOIN product_categories USING (product_id)
    WHERE order_id IS NOT NULL
), held AS (
    SELECT order_id, []::VARCHAR[] AS names, count(*) OVER () AS n FROM members GROUP BY order_id
    UNION ALL
    SELECT order_id, list_append(names, category), n
    FROM held
    JOIN members USING (order_id)
    WHERE names = [] OR category > names[-1]
    QUALIFY count(*) OVER (PARTITION BY names, category) >= greatest(5, n * 0.002)
)
SELECT array_to_string(names, ',') AS categories, len(names)::INT AS set_size, count(*) AS order_count,
    count(*) / n AS support
FROM held
WHERE names <> []
GROUP BY names, n
