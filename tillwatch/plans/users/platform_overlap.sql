-- Each month's users by combination of platforms.
-- uses: valid_days
WITH users AS (
    SELECT date // 100 AS month, user_name, bool_or(client IS NOT DISTINCT FROM 'pc') AS on_pc,
           bool_or(client IS NOT DISTINCT FROM 'iOS') AS on_ios,
           bool_or(client IS NULL OR client NOT IN ('pc', 'iOS')) AS on_android
    FROM logins JOIN valid_days ON day_text = login_date
    WHERE log_level = 'INFO' AND user_name IS NOT NULL
    GROUP BY ALL
)
SELECT month, on_pc, on_ios, on_android, count(*) AS user_count,
       count(*) / sum(count(*)) OVER (PARTITION BY month) AS share
FROM users
GROUP BY month, on_pc, on_ios, on_android
