-- The three highest earners of each week, platform and category.
-- uses: sales_facts
SELECT week, platform, category,
       (row_number() OVER (PARTITION BY week, platform, category ORDER BY sum(money) DESC, product_id))::INT AS rank,
       product_id, count(*) AS units, sum(money)::DOUBLE AS money_sum
FROM sales_facts
GROUP BY week, platform, category, product_id
QUALIFY rank <= 3
