-- Each hour's traffic against the median of the same hour on the seven days before.
-- uses: order_feed_lines, feed_logins
WITH events AS (
    SELECT 'order_lines' AS metric, date_trunc('hour', ts) AS hour_start, ts FROM order_feed_lines
    UNION ALL SELECT 'logins', date_trunc('hour', ts), ts FROM feed_logins
),
hours AS (
    SELECT metric, unnest(generate_series(min(hour_start), max(hour_start), INTERVAL 1 HOUR)) AS hour_start
    FROM events
    GROUP BY metric
),
series AS (
    SELECT metric, hour_start, count(ts) AS observed FROM hours LEFT JOIN events USING (metric, hour_start) GROUP BY ALL
),
compared AS (
    SELECT *, if(count(*) OVER earlier >= 3, median(observed) OVER earlier, NULL)::DOUBLE AS expected
    FROM series
    WINDOW earlier AS (
        PARTITION BY metric, hour(hour_start) ORDER BY hour_start ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING
    )
)
SELECT *, CASE WHEN expected IS NULL THEN 'unknown' WHEN observed > 2 * expected THEN 'high'
               WHEN 2 * observed < expected THEN 'low' ELSE 'normal' END AS verdict
FROM compared
