SELECT m.*,
    coalesce(
        CASE WHEN calculated_total_payments > calculated_total_oi THEN
            CASE WHEN double_charges > 0 THEN 'double_charge' WHEN unpriced THEN 'unpriced_item'
                WHEN no_freight THEN 'missing_freight' WHEN highest > numbers THEN 'missing_item' END
        ELSE
            CASE WHEN units > numbers THEN 'repeated_item' WHEN rejected THEN 'rejected_payment'
                WHEN missing_numbers > 0 THEN 'missing_payment' END
        END,
        'unexplained'
    ) AS likely_cause
FROM payment_mismatch m
JOIN (
    SELECT order_id, bool_or(price IS NULL OR price < 0) AS unpriced, bool_or(freight_value IS NULL) AS no_freight,
        max(order_item_id::BIGINT) AS highest, count(DISTINCT order_item_id) AS numbers, count(*) AS units
    FROM typed_items
    GROUP BY order_id
) USING (order_id)
JOIN (
    SELECT order_id, bool_or(coalesce(try_cast(payment_value::VARCHAR AS DECIMAL(14, 2)), 0) <= 0) AS rejected
    FROM raw_order_payments
    GROUP BY order_id
) USING (order_id)
LEFT JOIN payment_sequence_audit USING (order_id)
