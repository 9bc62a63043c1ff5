-- Each line of the feed with the number and sum of its price rows.
-- uses: order_feed_lines, condensed_price_list
SELECT order_id, product_id, ts, listings, price AS money
FROM order_feed_lines LEFT JOIN condensed_price_list USING (product_id)
