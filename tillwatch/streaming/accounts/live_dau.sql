-- Each day's distinct users.
-- uses: feed_logins
SELECT strftime(ts, '%Y%m%d')::BIGINT AS date, count(DISTINCT user_name) AS dau FROM feed_logins GROUP BY ALL
