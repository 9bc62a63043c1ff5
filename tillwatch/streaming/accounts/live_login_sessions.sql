-- Each user's lines, cut after every logout and wherever they pause for over 30 minutes.
-- uses: account_events
WITH instants AS (
    SELECT user_name, ts, count(*) AS lines, bool_or(upper(log_action) = 'LOGOUT') AS logout
    FROM account_events
    WHERE upper(log_level) <> 'ERROR'
    GROUP BY ALL
),
marked AS (
    SELECT *, if(NOT lag(logout) OVER history AND ts <= lag(ts) OVER history + INTERVAL 30 MINUTE, NULL, ts) AS opens
    FROM instants
    WINDOW history AS (PARTITION BY user_name ORDER BY ts)
)
SELECT user_name, started_at, max(ts) AS ended_at, sum(lines)::BIGINT AS messages, bool_or(logout) AS logged_out
FROM (SELECT *, max(opens) OVER (PARTITION BY user_name ORDER BY ts) AS started_at FROM marked)
GROUP BY ALL
