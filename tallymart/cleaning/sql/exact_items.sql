-- The clean items, with their amounts as exact decimals.
SELECT *, price + freight_value AS total_price FROM typed_items WHERE price >= 0
