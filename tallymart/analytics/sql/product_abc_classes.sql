SELECT product_id, sales::DOUBLE AS sales_total, position, through / everything AS cumulative_share,
    CASE WHEN through - sales < 0.8 * everything THEN 'A' WHEN through - sales < 0.95 * everything THEN 'B'
        ELSE 'C' END AS abc_class
FROM (
    SELECT *, row_number() OVER w AS position, sum(sales) OVER w AS through, sum(sales) OVER () AS everything
    FROM (SELECT product_id, sum(price) AS sales FROM exact_items GROUP BY ALL)
    WHERE product_id IS NOT NULL AND sales > 0
    WINDOW w AS (ORDER BY sales DESC, product_id)
)
