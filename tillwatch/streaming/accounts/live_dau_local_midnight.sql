-- Distinct users and logins per market and local day.
-- uses: feed_logins
SELECT time_zone, strftime(timezone(time_zone, timezone('UTC', ts)), '%Y%m%d')::BIGINT AS date,
       count(DISTINCT user_name) AS dau, count(*) AS logins
FROM (SELECT *, unnest(['Asia/Shanghai', 'America/New_York']) AS time_zone FROM feed_logins)
GROUP BY ALL
