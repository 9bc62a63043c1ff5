-- Sales per five minutes and category.
-- uses: order_feed_lines
SELECT time_bucket(INTERVAL 5 MINUTE, ts) AS window_start, productid IS NOT NULL AS listed, category, count(*) AS units,
       count(DISTINCT order_id) AS order_count, coalesce(sum(price), 0)::DOUBLE AS money_sum
FROM order_feed_lines LEFT JOIN products ON productid = product_id
GROUP BY ALL
