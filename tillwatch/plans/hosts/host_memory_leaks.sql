-- Each host's Theil-Sen line through its hourly median memory use, from every pair of its hours.
-- uses: host_samples
WITH hourly AS (
    SELECT hostname, epoch_us(ts) // 3600000000 AS slot, median(memoryPercent) AS used
    FROM host_samples
    WHERE kind = 'memory' AND hostname IS NOT NULL
    GROUP BY ALL
),
growths AS (
    SELECT a.hostname, median((b.used - a.used) / (b.slot - a.slot)) AS growth
    FROM hourly a JOIN hourly b ON a.hostname = b.hostname AND a.slot < b.slot
    GROUP BY ALL
),
fitted AS (
    SELECT hostname, growth, count(*) AS points, median(used + growth * (newest - slot)) AS percent_now
    FROM hourly JOIN growths USING (hostname), (SELECT max(slot) AS newest FROM hourly)
    GROUP BY ALL
)
SELECT hostname, points, percent_now, percent_now + 168 * growth AS percent_in_week,
       CASE WHEN round(percent_in_week, 6) > 100 THEN if(percent_now >= 100, 0, (100 - percent_now) / growth) END
           AS hours_left
FROM fitted
WHERE points >= 3
