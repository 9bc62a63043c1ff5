-- The podium after each window with a sale, by recounting the day up to it.
-- uses: order_feed_sales
WITH sales AS (SELECT ts::DATE AS day, time_bucket(INTERVAL 30 SECOND, ts) AS tick, product_id FROM order_feed_sales),
ticks AS (SELECT DISTINCT day, tick FROM sales),
ranked AS (
    SELECT t.tick, product_id, count(*) AS sells,
           row_number() OVER (PARTITION BY t.tick ORDER BY count(*) DESC, product_id) AS rank
    FROM ticks t JOIN sales s ON s.day = t.day AND s.tick <= t.tick
    GROUP BY t.tick, product_id
    QUALIFY rank <= 3
)
SELECT strftime(tick, '%Y%m%d%H%M%S')::BIGINT AS time, rank::INT AS rank, coalesce(product_id, '') AS product_id,
       coalesce(sells, 0) AS sells
FROM (SELECT tick, unnest([1, 2, 3]) AS rank FROM ticks) LEFT JOIN ranked USING (tick, rank)
