-- Each dated table's rows on every day of the history, against the median of the week before.
-- uses: valid_days, load_daily_tables
WITH days AS (SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS day FROM valid_days),
grid AS (
    SELECT unnest(['order_lines', 'order_headers', 'logins', 'registrations']) AS table_name,
           strftime(day, '%Y%m%d')::BIGINT AS date
    FROM days
),
series AS (
    SELECT table_name, date, coalesce(row_count, 0) AS row_count
    FROM grid LEFT JOIN load_daily_tables USING (table_name, date)
)
SELECT *, if(count(*) OVER earlier >= 3, median(row_count) OVER earlier, NULL)::DOUBLE AS expected,
       CASE WHEN row_count = 0 THEN 'missing' WHEN row_count * 2 < expected THEN 'thin' ELSE 'loaded' END AS status
FROM series
WINDOW earlier AS (PARTITION BY table_name ORDER BY date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
