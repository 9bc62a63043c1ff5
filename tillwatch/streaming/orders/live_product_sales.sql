-- Each product's sales per day.
-- uses: order_feed_sales
SELECT strftime(ts, '%Y%m%d')::BIGINT AS date, product_id, count(*) AS sells FROM order_feed_sales GROUP BY ALL
