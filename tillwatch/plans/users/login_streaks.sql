-- Each user's runs of consecutive active days.
-- uses: active_days
WITH starts AS (
    SELECT *, if(lag(day) OVER (PARTITION BY user_name ORDER BY day) = day - 1, NULL, day) AS opens FROM active_days
),
streaks AS (
    SELECT user_name, first_day, count(*) AS days, max(day) = (SELECT max(day) FROM active_days) AS is_current
    FROM (SELECT *, max(opens) OVER (PARTITION BY user_name ORDER BY day) AS first_day FROM starts)
    GROUP BY user_name, first_day
)
SELECT user_name, count(*) AS streaks, max(days) AS longest_days,
       strftime(first(first_day ORDER BY days DESC, first_day), '%Y%m%d')::BIGINT AS longest_start,
       coalesce(max(days) FILTER (is_current), 0) AS current_days
FROM streaks
GROUP BY user_name
