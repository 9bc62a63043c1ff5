-- The sliding hours in which a product sold five times and at least twice as often as in the hour before.
-- uses: order_feed_sales
WITH hours AS (
    SELECT window_start, product_id, count(*) AS sells
    FROM (
        SELECT product_id, time_bucket(INTERVAL 15 MINUTE, ts) - to_minutes(unnest([0, 15, 30, 45])) AS window_start
        FROM order_feed_sales
    )
    GROUP BY ALL
)
SELECT h.*, coalesce(earlier.sells, 0) AS previous_sells
FROM hours h
LEFT JOIN hours earlier ON earlier.product_id = h.product_id AND earlier.window_start = h.window_start - INTERVAL 1 HOUR
WHERE h.sells >= 5 AND h.sells >= 2 * coalesce(earlier.sells, 0)
