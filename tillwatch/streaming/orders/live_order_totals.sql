-- Distinct orders and revenue per 30 seconds.
-- uses: order_feed_lines
SELECT strftime(time_bucket(INTERVAL 30 SECOND, ts), '%Y%m%d%H%M%S')::BIGINT AS time,
       strftime(ts, '%Y%m%d')::BIGINT AS order_date,
       count(DISTINCT order_id) AS order_count, coalesce(sum(price), 0)::DOUBLE AS money_sum
FROM order_feed_lines LEFT JOIN products ON productid = product_id
GROUP BY ALL
