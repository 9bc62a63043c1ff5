-- Each day's users among the logins that came before a message ten minutes past its midnight.
-- uses: log_tokens
WITH clocked AS (
    SELECT *, date_trunc('day', ts) + INTERVAL '1 day 10 minutes' AS closes_at, max(ts) OVER () AS newest,
           max(ts) OVER (ORDER BY msg_offset RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest_before
    FROM log_tokens
    WHERE feed = 'login'
)
SELECT strftime(ts, '%Y%m%d')::BIGINT AS date,
       count(DISTINCT tokens[15]) FILTER ((newest_before >= closes_at) IS NOT TRUE) AS dau,
       count(*) FILTER (newest_before >= closes_at) AS late_logins, bool_or(newest >= closes_at) AS closed
FROM clocked
WHERE len(tokens) = 16 AND upper(tokens[9]) <> 'ERROR' AND upper(tokens[11]) = 'LOGIN'
GROUP BY date
