-- Each order's lines, cut wherever they pause for over ten minutes.
-- uses: order_feed_lines
WITH marked AS (
    SELECT *, if(ts <= lag(ts) OVER (PARTITION BY order_id ORDER BY ts) + INTERVAL 10 MINUTE, NULL, ts) AS opens
    FROM order_feed_lines
)
SELECT order_id, started_at, max(ts) AS ended_at, count(*) AS messages, count(DISTINCT (product_id, position)) AS units,
       string_agg(DISTINCT product_id, ',' ORDER BY product_id) AS product_ids
FROM (SELECT *, max(opens) OVER (PARTITION BY order_id ORDER BY ts) AS started_at FROM marked)
GROUP BY ALL
