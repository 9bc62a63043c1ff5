-- The true numbers that the stored sketches estimate.
-- uses: active_days
WITH periods AS (
    SELECT user_name, day, unnest(['day', 'week', 'month', 'all']) AS period,
           unnest([day, date_trunc('week', day), date_trunc('month', day), min(day) OVER ()]) AS first_day
    FROM active_days
)
SELECT period, strftime(first_day, '%Y%m%d')::BIGINT AS period_start, count(DISTINCT day) AS active_days,
       count(DISTINCT user_name) AS active_users
FROM periods
GROUP BY ALL
