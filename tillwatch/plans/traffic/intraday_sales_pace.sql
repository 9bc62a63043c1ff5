-- Revenue so far at each hour, against the same time of the day before.
-- uses: order_feed_lines
WITH priced AS (
    SELECT date_trunc('hour', ts) AS hour_start, price
    FROM order_feed_lines LEFT JOIN products ON productid = product_id
),
hours AS (
    SELECT unnest(range(day, day + INTERVAL 1 DAY, INTERVAL 1 HOUR)) AS hour_start
    FROM (SELECT DISTINCT hour_start::DATE::TIMESTAMP AS day FROM priced)
),
running AS (
    SELECT hour_start,
           (sum(coalesce(sum(price), 0)) OVER (PARTITION BY hour_start::DATE ORDER BY hour_start))::DOUBLE AS so_far,
           (sum(coalesce(sum(price), 0)) OVER (PARTITION BY hour_start::DATE))::DOUBLE AS whole_day
    FROM hours LEFT JOIN priced USING (hour_start)
    GROUP BY hour_start
)
SELECT today.hour_start, today.so_far AS money_so_far, earlier.so_far AS day_before_so_far,
       today.so_far / nullif(earlier.so_far, 0) AS pace, pace * earlier.whole_day AS projected_money
FROM running today LEFT JOIN running earlier ON earlier.hour_start = today.hour_start - INTERVAL 1 DAY
WHERE today.hour_start <= (SELECT max(hour_start) FROM priced)
