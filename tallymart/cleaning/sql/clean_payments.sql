SELECT * REPLACE (payment_value::DOUBLE AS payment_value) FROM exact_payments
