-- The live figures of every 30 seconds of each active day.
-- uses: order_feed_lines, feed_logins, feed_registrations, live_order_totals
WITH days AS (
    SELECT ts::DATE AS day FROM order_feed_lines
    UNION SELECT ts::DATE FROM feed_logins
    UNION SELECT ts::DATE FROM feed_registrations
),
ticks AS (SELECT day, unnest(range(day::TIMESTAMP, day + INTERVAL 1 DAY, INTERVAL 30 SECOND)) AS tick FROM days),
signups AS (
    SELECT time_bucket(INTERVAL 30 SECOND, ts) AS tick, count(*) AS signups FROM feed_registrations GROUP BY ALL
),
arrivals AS (
    SELECT time_bucket(INTERVAL 30 SECOND, first_login) AS tick, count(*) AS arrivals
    FROM (SELECT min(ts) AS first_login FROM feed_logins GROUP BY ts::DATE, user_name)
    GROUP BY ALL
)
SELECT strftime(tick, '%Y%m%d%H%M%S')::BIGINT AS time, coalesce(signups, 0) AS regCnt,
       coalesce(order_count, 0) AS order_count, coalesce(money_sum, 0) AS money_sum,
       (sum(coalesce(arrivals, 0)) OVER (PARTITION BY day ORDER BY tick))::BIGINT AS dau
FROM ticks LEFT JOIN signups USING (tick) LEFT JOIN arrivals USING (tick)
LEFT JOIN live_order_totals totals ON totals.time = strftime(tick, '%Y%m%d%H%M%S')::BIGINT
