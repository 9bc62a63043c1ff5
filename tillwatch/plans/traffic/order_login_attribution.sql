-- Each order in the feed with its buyer's latest login of the 24 hours before.
-- uses: order_feed_lines, feed_logins
WITH placed AS (
    SELECT order_id, min(ts) AS ordered_at, min(user_name) AS user_name
    FROM order_feed_lines LEFT JOIN order_headers USING (order_id)
    GROUP BY order_id
)
SELECT p.*, l.ts AS login_at, l.client AS login_client,
       (epoch_us(ordered_at) - epoch_us(l.ts)) / 1e6 AS seconds_to_order
FROM placed p
LEFT JOIN feed_logins l ON l.user_name = p.user_name AND l.ts BETWEEN ordered_at - INTERVAL 24 HOUR AND ordered_at
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY l.ts DESC, l.client) = 1
