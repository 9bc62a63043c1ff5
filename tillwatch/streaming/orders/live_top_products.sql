-- Each day's final podium.
-- uses: live_product_sales
WITH days AS (
    SELECT date, list(product_id ORDER BY sells DESC, product_id) AS ids, list(sells ORDER BY sells DESC) AS counts
    FROM live_product_sales
    GROUP BY date
)
SELECT date,
       coalesce(ids[1], '') AS first_product, coalesce(counts[1], 0) AS first_sells,
       coalesce(ids[2], '') AS second_product, coalesce(counts[2], 0) AS second_sells,
       coalesce(ids[3], '') AS third_product, coalesce(counts[3], 0) AS third_sells
FROM days
