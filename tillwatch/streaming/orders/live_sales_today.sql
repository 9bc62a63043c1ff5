-- Each day's orders, units and revenue, with resent lines counted once.
-- uses: order_feed_lines
WITH units AS (
    SELECT strftime(ts, '%Y%m%d')::BIGINT AS date, order_id, product_id, position, count(*) AS copies
    FROM order_feed_lines
    GROUP BY ALL
)
SELECT date, count(DISTINCT order_id) AS order_count, count(*) AS units, sum(copies - 1)::BIGINT AS resent,
       coalesce(sum((SELECT sum(price) FROM products WHERE productid = product_id)), 0)::DOUBLE AS money_sum
FROM units
GROUP BY date
