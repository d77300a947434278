SELECT order_id, order_delivered_customer_date::DATE > order_estimated_delivery_date::DATE AS is_late
FROM clean_orders
WHERE order_purchase_timestamp >= '2025-06-01' AND order_estimated_delivery_date IS NOT NULL
