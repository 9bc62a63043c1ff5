-- The users online at every login and every full hour, and each hour's greatest number.
-- uses: account_events
WITH instants AS (
    SELECT user_name, ts, bool_or(upper(log_action) = 'LOGOUT') AS logged_out
    FROM account_events
    WHERE upper(log_level) <> 'ERROR' AND upper(log_action) IN ('LOGIN', 'LOGOUT')
    GROUP BY ALL
),
online AS (
    SELECT ts, least(ts + INTERVAL 30 MINUTE, lead(ts) OVER (PARTITION BY user_name ORDER BY ts)) AS ends, logged_out
    FROM instants
    QUALIFY NOT logged_out
),
probes AS (SELECT ts AS probe FROM online UNION SELECT date_trunc('hour', ends) FROM online),
counted AS (SELECT probe, count(*) AS users FROM probes JOIN online ON probe >= ts AND probe < ends GROUP BY probe)
SELECT date_trunc('hour', probe) AS hour_start, max(users) AS peak_users,
       first(probe ORDER BY users DESC, probe) AS peak_at
FROM counted
GROUP BY ALL
