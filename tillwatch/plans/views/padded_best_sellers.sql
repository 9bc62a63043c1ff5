-- Three places for every trading day.
-- uses: trading_days, daily_best_sellers
SELECT date, rank, coalesce(product_id, '') AS product_id, coalesce(sells, 0) AS sells
FROM (SELECT date, unnest([1, 2, 3]) AS rank FROM trading_days) LEFT JOIN daily_best_sellers USING (date, rank)
