FROM clean_orders UNION ALL BY NAME FROM order_versions WHERE drop_date IS NOT NULL
