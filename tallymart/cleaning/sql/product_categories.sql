SELECT product_id, min(product_category_name_english) AS category FROM clean_products GROUP BY ALL
