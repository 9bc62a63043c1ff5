-- Each day's three best sellers.
-- uses: daily_product_sales
SELECT *, (row_number() OVER (PARTITION BY date ORDER BY sells DESC, product_id))::INT AS rank
FROM daily_product_sales
QUALIFY rank <= 3
