-- The true numbers that the live sketches estimate.
-- uses: feed_logins
SELECT strftime(ts, '%Y%m%d')::BIGINT AS date, platform, count(*) AS logins, count(DISTINCT user_name) AS dau
FROM (SELECT *, unnest(['all', if(client IN ('pc', 'iOS'), client, 'android')]) AS platform FROM feed_logins)
GROUP BY ALL
