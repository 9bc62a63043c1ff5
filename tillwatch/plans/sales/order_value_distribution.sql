-- The sizes and values of each day's orders.
-- uses: valid_days, counted_orders, sales_facts
WITH sizes AS (
    SELECT date, order_id, count(*) AS size FROM order_lines JOIN valid_days ON day_text = order_date GROUP BY ALL
),
amounts AS (SELECT date, order_id, sum(money) AS money FROM sales_facts GROUP BY ALL),
days AS (
    SELECT date, count(*) AS n, avg(size) AS mean_size, list_sort(list(coalesce(money, 0)::DOUBLE)) AS amounts
    FROM counted_orders JOIN sizes USING (date, order_id) LEFT JOIN amounts USING (date, order_id)
    GROUP BY date
)
SELECT date AS order_date, n AS order_count, mean_size, list_avg(amounts) AS mean_value,
       amounts[(n * 50 + 99) // 100] AS p50_value, amounts[(n * 90 + 99) // 100] AS p90_value,
       amounts[(n * 99 + 99) // 100] AS p99_value, amounts[n] AS max_value
FROM days
