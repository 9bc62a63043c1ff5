-- The pauses of over a minute between a host's samples, and after its last one.
-- uses: host_samples
WITH signs AS (SELECT DISTINCT hostname, ts FROM host_samples WHERE hostname IS NOT NULL)
SELECT hostname, ts AS last_seen, lead(ts) OVER (PARTITION BY hostname ORDER BY ts) AS back_at,
       (epoch_us(coalesce(back_at, max(ts) OVER ())) - epoch_us(ts)) / 1e6 AS silent_seconds
FROM signs
QUALIFY silent_seconds > 60
