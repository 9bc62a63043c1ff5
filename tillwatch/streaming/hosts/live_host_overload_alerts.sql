-- Runs of three or more adjacent 5-second windows with a mean of at least 90.
-- uses: host_readings
WITH overloaded AS (
    SELECT hostname, gauge, time_bucket(INTERVAL 5 SECOND, ts) AS tick, avg(reading) AS mean
    FROM host_readings
    WHERE hostname IS NOT NULL AND gauge IN ('cpuPercent', 'memoryPercent')
    GROUP BY ALL
    HAVING round(avg(reading), 6) >= 90
)
SELECT hostname, gauge, min(tick) AS started_at, max(tick) + INTERVAL 5 SECOND AS ended_at, count(*) AS windows,
       max(mean) AS peak_mean
FROM (
    SELECT *, tick - to_seconds(5 * row_number() OVER (PARTITION BY hostname, gauge ORDER BY tick)) AS run
    FROM overloaded
)
GROUP BY hostname, gauge, run
HAVING count(*) >= 3
