SELECT if(uncertain, if(open > 0, 'receivable_plus_freight', 'surplus_before_freight'),
        if(open > 0, 'receivable', 'refund_due')) AS kind,
    CASE WHEN age >= 365 THEN 365 WHEN age >= 90 THEN 90 WHEN age >= 60 THEN 60 WHEN age >= 30 THEN 30
        WHEN age < 30 THEN 0 END AS min_age_days,
    count(*) AS order_count, sum(abs(open))::DOUBLE AS balance
FROM (
    SELECT DATE '2025-10-01' - order_purchase_timestamp::DATE AS age, order_status = 'delivered' AND unknown AS uncertain,
        CASE WHEN order_status = 'delivered' THEN cost - coalesce(paid, 0)
            WHEN order_status IN ('cancelled', 'canceled', 'unavailable') THEN -paid END AS open
    FROM clean_orders
    JOIN order_balances USING (order_id)
    LEFT JOIN (
        SELECT order_id, sum(price + coalesce(freight_value, 0)) AS cost, bool_or(freight_value IS NULL) AS unknown
        FROM exact_items GROUP BY ALL
    ) USING (order_id)
)
WHERE abs(open) > 0.01
GROUP BY ALL
