-- Users per written day, by whether any of their logins came in time.
-- uses: feed_logins
WITH dated AS (
    SELECT user_name, ts, coalesce(
        if(regexp_full_match(written_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND written_date >= '0001',
           try_strptime(written_date, '%Y-%m-%d'), NULL),
        ts
    )::DATE AS day
    FROM feed_logins
),
users AS (
    SELECT day, count(*) AS logins, count(*) FILTER (ts >= day + INTERVAL '1 day 10 minutes') AS late
    FROM dated
    GROUP BY day, user_name
)
SELECT strftime(day, '%Y%m%d')::BIGINT AS date, count(*) FILTER (late < logins) AS dau,
       sum(late)::BIGINT AS late_logins,
       count(*) FILTER (late = logins) AS missed_users
FROM users
GROUP BY day
