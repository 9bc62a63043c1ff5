-- The sliding five minutes in which a user failed to log in at least five times.
-- uses: account_events
WITH attempts AS (
    SELECT user_name, ts, upper(log_level) = 'ERROR' AS failed,
           date_trunc('minute', ts) - to_minutes(unnest([0, 1, 2, 3, 4])) AS window_start
    FROM account_events
    WHERE upper(log_action) = 'LOGIN'
)
SELECT user_name, window_start, count(*) FILTER (failed) AS failures, count(*) FILTER (NOT failed) AS successes,
       coalesce(max(ts) FILTER (NOT failed) > max(ts) FILTER (failed), false) AS ended_in_success
FROM attempts
GROUP BY ALL
HAVING failures >= 5
