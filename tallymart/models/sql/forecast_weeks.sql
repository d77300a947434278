SELECT category, week_start, coalesce(units, 0) AS actual_units
FROM (
    SELECT DISTINCT category, DATE '2025-08-04' + 7 * range::INT AS week_start
    FROM weekly_category_units past, range(8)
    WHERE past.week_start < '2025-08-04'
)
LEFT JOIN weekly_category_units USING (category, week_start)
