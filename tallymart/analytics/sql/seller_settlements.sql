WITH sold AS (
    SELECT order_id, seller_id, (sum(price + coalesce(freight_value, 0)) * 100)::HUGEINT AS cents,
        sum(cents) OVER (PARTITION BY order_id) AS owed_cents
    FROM exact_items
    GROUP BY order_id, seller_id
    QUALIFY owed_cents > 0
), parcels AS (
    SELECT order_id, seller_id, date_trunc('month', order_purchase_timestamp)::DATE AS purchase_month,
        (paid * 100)::HUGEINT AS paid_cents, coalesce(owed_cents, 1) AS owed_cents, coalesce(cents, 0) AS sold_cents
    FROM clean_orders
    JOIN order_balances USING (order_id)
    LEFT JOIN sold USING (order_id)
    WHERE order_status = 'delivered' AND paid IS NOT NULL
), shares AS (
    SELECT *, paid_cents * sold_cents // owed_cents AS rounded_down,
        row_number() OVER (PARTITION BY order_id ORDER BY sold_cents DESC, seller_id DESC NULLS LAST) AS place,
        paid_cents - sum(rounded_down) OVER (PARTITION BY order_id) AS leftover
    FROM parcels
)
SELECT seller_id, purchase_month, count(*) AS order_count, sum(sold_cents) / 100 AS sales_total,
    sum(rounded_down + if(place = 1, leftover, 0)) / 100 AS paid_share
FROM shares
GROUP BY ALL
