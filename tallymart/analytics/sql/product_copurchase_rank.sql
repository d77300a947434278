WITH RECURSIVE links AS MATERIALIZED (
    SELECT a.product_id AS giver, b.product_id AS taker, count(*) / sum(count(*)) OVER (PARTITION BY giver) AS share
    FROM basket_products a
    JOIN basket_products b ON a.order_id = b.order_id AND a.product_id <> b.product_id
    GROUP BY giver, taker
), steps AS (
    SELECT giver AS product_id, count(*) AS neighbour_count, count(*) OVER () AS n, 1 / n AS score, 0 AS step
    FROM links
    GROUP BY giver
    UNION ALL
    SELECT taker, count(*), n, 0.15 / n + 0.85 * sum(score * share), step + 1
    FROM steps
    JOIN links ON giver = product_id
    WHERE step < 20
    GROUP BY taker, n, step
)
SELECT product_id, neighbour_count, score FROM steps WHERE step = 20
