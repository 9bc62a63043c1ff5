-- Each platform's daily revenue with its moving comparisons.
-- uses: sales_facts
WITH days AS (SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day FROM sales_facts),
series AS (
    SELECT day, platform, coalesce(sum(money), 0) AS money
    FROM (SELECT day, unnest(['pc', 'iOS', 'android']) AS platform FROM days)
    LEFT JOIN sales_facts USING (day, platform)
    GROUP BY ALL
)
SELECT strftime(day, '%Y%m%d')::BIGINT AS date, platform, money::DOUBLE AS money_sum,
       (avg(money) OVER (history ROWS 6 PRECEDING))::DOUBLE AS mean_7d,
       (money - lag(money, 7) OVER history)::DOUBLE / nullif(lag(money, 7) OVER history, 0)::DOUBLE AS week_change,
       (sum(money) OVER (PARTITION BY platform, date_trunc('month', day) ORDER BY day))::DOUBLE AS month_to_date
FROM series
WINDOW history AS (PARTITION BY platform ORDER BY day)
