-- The runs of 10-second windows without an arrival, from a grid of every watched feed and window.
WITH heard AS (SELECT DISTINCT feed, epoch_us(arrived_at) // 10000000 AS slot FROM inbox_messages),
slots AS (SELECT unnest(generate_series(min(slot), max(slot))) AS slot FROM heard),
silent AS (
    SELECT feed, slot, slot NOT IN (SELECT slot FROM heard) AS blackout,
           slot - row_number() OVER (PARTITION BY feed ORDER BY slot) AS run
    FROM (SELECT feed, slot FROM topic_partitions, slots EXCEPT SELECT feed, slot FROM heard)
)
SELECT feed, make_timestamp(min(slot) * 10000000) AS started_at, make_timestamp((max(slot) + 1) * 10000000) AS ended_at,
       count(*) AS windows, count(*) FILTER (blackout) AS blackout_windows,
       max(slot) = (SELECT max(slot) FROM heard) AS ongoing
FROM silent
GROUP BY feed, run
