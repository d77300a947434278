SELECT payment_status, count(*) AS order_count FROM order_facts GROUP BY ALL
