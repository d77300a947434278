WITH RECURSIVE links AS MATERIALIZED (
    SELECT DISTINCT a.customer_id AS here, b.customer_id AS there
    FROM raw_customers a
    JOIN raw_customers b USING (customer_unique_id)
    WHERE a.customer_id <> b.customer_id
), reach AS (
    SELECT customer_id, customer_id AS reached FROM raw_customers WHERE customer_id IS NOT NULL
    UNION SELECT customer_id, there FROM reach JOIN links ON here = reached
), members AS (
    SELECT customer_id, min(reached) AS group_id, count(*) AS account_count FROM reach GROUP BY ALL
)
SELECT members.*, person_id_count
FROM members
JOIN (
    SELECT group_id, count(DISTINCT customer_unique_id) AS person_id_count
    FROM members
    JOIN raw_customers USING (customer_id)
    GROUP BY ALL
) USING (group_id)
