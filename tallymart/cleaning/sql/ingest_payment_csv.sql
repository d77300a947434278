WITH matched AS (
    SELECT *, '^' || repeat('("(?:[^"]|"")*"|[^",]*),', 5) || '$' AS pattern,
        regexp_matches(line_text || ',', pattern) AS has_five,
        [regexp_extract(line_text || ',', '^(?:(?:"(?:[^"]|"")*"|[^",]*),){' || n || '}("(?:[^"]|"")*"|[^",]*),', 1)
            FOR n IN range(5)] AS quoted
    FROM payment_file_lines
    WHERE line_no <> 1 AND line_text <> ''
), judged AS (
    SELECT *, [nullif(if(q LIKE '"%', replace(q[2:-2], '""', '"'), q), '') FOR q IN quoted] AS f,
        has_five
        AND (f[2] IS NULL OR f[2] SIMILAR TO '-?\d+' AND try_cast(f[2] AS BIGINT) IS NOT NULL)
        AND (f[4] IS NULL OR f[4] SIMILAR TO '-?\d+' AND try_cast(f[4] AS BIGINT) IS NOT NULL)
        AND (f[5] IS NULL OR f[5] SIMILAR TO '-?\d+(\.\d+)?') AS is_valid
    FROM matched
)
SELECT file_name, line_no, drop_date, is_valid, v[1] AS order_id, v[2]::BIGINT AS payment_sequential,
    v[3] AS payment_type, v[4]::BIGINT AS payment_installments, v[5]::DOUBLE AS payment_value
FROM (SELECT *, if(is_valid, f, NULL) AS v FROM judged)
