WITH priced AS (
    SELECT *, (price * 100)::BIGINT AS cents, median(cents) OVER product AS middle, count(*) OVER product AS units
    FROM exact_items
    WHERE product_id IS NOT NULL AND price > 0
    WINDOW product AS (PARTITION BY product_id)
)
SELECT order_id, order_item_id, product_id, seller_id, price::DOUBLE AS price, middle / 100 AS median_price
FROM priced
WHERE units >= 5 AND (cents > 5 * middle OR 5 * cents < middle)
