-- Active users and buyers per day and platform.
-- uses: valid_days, fulfilled_headers
WITH seen AS (
    SELECT date, client, user_name, true AS active
    FROM logins JOIN valid_days ON day_text = login_date
    WHERE log_level = 'INFO' AND user_name IS NOT NULL
    UNION ALL SELECT date, client, user_name, false FROM fulfilled_headers
),
users AS (
    SELECT date, CASE WHEN client IN ('pc', 'iOS') THEN client ELSE 'android' END AS platform, user_name,
           bool_or(active) AS is_active, bool_or(NOT active) AS is_buyer
    FROM seen
    GROUP BY ALL
)
SELECT date, platform, count(*) FILTER (is_active) AS active_users, count(*) FILTER (is_buyer) AS buyers,
       count(*) FILTER (is_active AND is_buyer) AS active_buyers, active_buyers / nullif(active_users, 0) AS conversion
FROM users
GROUP BY date, platform
