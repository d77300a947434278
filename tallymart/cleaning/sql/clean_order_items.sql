SELECT * REPLACE (price::DOUBLE AS price, freight_value::DOUBLE AS freight_value, total_price::DOUBLE AS total_price)
FROM exact_items
