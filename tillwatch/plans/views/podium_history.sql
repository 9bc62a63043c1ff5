-- The podium of every trading day.
-- uses: padded_best_sellers
SELECT date,
       max(product_id) FILTER (rank = 1) AS first_product, max(sells) FILTER (rank = 1) AS first_sells,
       max(product_id) FILTER (rank = 2) AS second_product, max(sells) FILTER (rank = 2) AS second_sells,
       max(product_id) FILTER (rank = 3) AS third_product, max(sells) FILTER (rank = 3) AS third_sells
FROM padded_best_sellers
GROUP BY date
