-- Sales by week, platform and category with every subtotal.
-- uses: sales_facts
SELECT grouping(week, platform, category)::INT AS rolled_up, week, platform, category, count(*) AS units,
       count(DISTINCT order_id) AS order_count, count(DISTINCT user_name) AS buyers, sum(money)::DOUBLE AS money_sum
FROM sales_facts
GROUP BY CUBE (week, platform, category)
HAVING count(*) > 0
