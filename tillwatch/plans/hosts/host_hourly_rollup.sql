-- Hourly statistics per host and gauge.
-- uses: host_readings
SELECT hostname, date_trunc('hour', ts) AS hour_start, gauge, count(*) AS readings, avg(reading) AS mean_value,
       min(reading) AS min_value, max(reading) AS max_value,
       list(reading ORDER BY reading)[(count(*) * 95 + 99) // 100] AS p95_value
FROM host_readings
GROUP BY ALL
