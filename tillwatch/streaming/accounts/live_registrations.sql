-- Registrations per 10 seconds.
-- uses: feed_registrations
SELECT strftime(time_bucket(INTERVAL 10 SECOND, ts), '%Y%m%d%H%M%S')::BIGINT AS time,
       strftime(ts, '%Y%m%d')::BIGINT AS date, count(*) AS regCnt
FROM feed_registrations
GROUP BY ALL
