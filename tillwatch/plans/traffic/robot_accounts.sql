-- The accounts with log lines in at least 20 hours of a day.
-- uses: account_events
SELECT strftime(ts, '%Y%m%d')::BIGINT AS date, user_name, count(DISTINCT hour(ts)) AS active_hours,
       count(*) AS messages, count(*) / sum(count(*)) OVER (PARTITION BY date) AS day_share
FROM account_events
GROUP BY date, user_name
QUALIFY active_hours >= 20
