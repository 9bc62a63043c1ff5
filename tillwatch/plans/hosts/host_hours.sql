-- Each named host's CPU load per hour, beside that hour's traffic.
-- uses: host_samples
WITH traffic AS (
    SELECT date_trunc('hour', make_timestamp(epoch_us(ts))) AS hour_start,
           count(*) FILTER (is_order) AS orders, count(*) FILTER (NOT is_order) AS logins
    FROM (SELECT ts, true AS is_order FROM order_messages UNION ALL SELECT ts, false FROM login_messages)
    GROUP BY ALL
),
cpu AS (
    SELECT hostname, date_trunc('hour', ts) AS hour_start, avg(cpuPercent) AS mean_cpu, max(cpuPercent) AS top_cpu
    FROM host_samples
    WHERE kind = 'cpu' AND hostname IS NOT NULL
    GROUP BY ALL
)
SELECT cpu.*, coalesce(orders, 0) AS order_traffic, coalesce(logins, 0) AS login_traffic
FROM cpu LEFT JOIN traffic USING (hour_start)
