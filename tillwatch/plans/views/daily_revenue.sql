-- Each day's revenue per platform, for the days with an order.
-- uses: daily_order_counts, sales_facts
SELECT date, coalesce(sum(money), 0)::DOUBLE AS money_sum,
       coalesce(sum(money) FILTER (platform = 'pc'), 0)::DOUBLE AS pc_money,
       coalesce(sum(money) FILTER (platform = 'iOS'), 0)::DOUBLE AS ios_money,
       coalesce(sum(money) FILTER (platform = 'android'), 0)::DOUBLE AS android_money
FROM daily_order_counts LEFT JOIN sales_facts USING (date)
GROUP BY date
