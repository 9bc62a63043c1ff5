-- The outcome of every message, counted by feed and day.
-- uses: ingest_order_messages, ingest_login_messages, ingest_registration_messages, ingest_host_messages
WITH outcomes AS (
    SELECT 'order' AS feed, order_date AS date, status AS reason FROM ingest_order_messages
    UNION ALL
    SELECT 'login', login_date, CASE WHEN upper(log_level) = 'ERROR' THEN 'error_level'
                                     WHEN upper(log_action) <> 'LOGIN' THEN 'other_action' ELSE status END
    FROM ingest_login_messages
    UNION ALL
    SELECT 'registration', reg_time, if(upper(log_level) = 'ERROR', 'error_level', status)
    FROM ingest_registration_messages
    UNION ALL
    SELECT 'host', strftime(ts, '%Y%m%d')::BIGINT, status FROM ingest_host_messages
)
SELECT feed, date, if(reason = 'ok', 'accepted', reason) AS outcome, count(*) AS messages,
       count(*) / sum(count(*)) OVER (PARTITION BY feed, date) AS share
FROM outcomes
GROUP BY feed, date, reason
