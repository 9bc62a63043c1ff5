-- The rows of each dated table by load status and day.
-- uses: valid_days
WITH extracts AS (
    SELECT 'order_lines' AS table_name, order_date AS day_text, copies
    FROM (SELECT *, count(*) AS copies FROM order_lines GROUP BY ALL)
    UNION ALL SELECT 'order_headers', order_date, copies
    FROM (SELECT *, count(*) AS copies FROM order_headers GROUP BY ALL)
    UNION ALL SELECT 'logins', login_date, copies FROM (SELECT *, count(*) AS copies FROM logins GROUP BY ALL)
    UNION ALL SELECT 'registrations', reg_time, copies
    FROM (SELECT *, count(*) AS copies FROM registrations GROUP BY ALL)
)
SELECT table_name,
       CASE WHEN day_text IS NULL THEN 'null_day' WHEN date IS NULL THEN 'bad_day' ELSE 'loaded' END AS status,
       date, sum(copies)::BIGINT AS row_count, count(*) AS distinct_rows
FROM extracts LEFT JOIN valid_days USING (day_text)
GROUP BY ALL
