-- Each day's orders per platform.
-- uses: counted_orders
SELECT date, count(*) AS total_orders,
       count(*) FILTER (client = 'pc') AS pc_count,
       count(*) FILTER (client = 'iOS') AS ios_count,
       count(*) FILTER (client IS NULL OR client NOT IN ('pc', 'iOS')) AS android_count
FROM counted_orders
GROUP BY date
