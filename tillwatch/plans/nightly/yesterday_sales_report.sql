-- Orders and revenue per platform on the day before the trial run date.
-- uses: daily_order_counts, daily_revenue
SELECT coalesce(COLUMNS(*), 0)
FROM (
    SELECT * RENAME (date AS order_date)
    FROM (SELECT 20240313::BIGINT AS date)
    LEFT JOIN daily_order_counts USING (date)
    LEFT JOIN daily_revenue USING (date)
)
