-- Every host message with its kind, its status and, if it is sound, its gauges.
WITH split AS (
    SELECT *, [
        if(regexp_full_match(t, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
           AND isfinite(TRY_CAST(t AS DOUBLE)),
           TRY_CAST(t AS DOUBLE), NULL)
        FOR t IN string_split(msg_value, ' ') IF t <> ''
    ] AS n
    FROM host_messages
),
classified AS (
    SELECT *, CASE len(n) WHEN 9 THEN 'cpu' WHEN 12 THEN 'memory' WHEN 7 THEN 'diskio' WHEN 10 THEN 'netio' END AS kind,
           CASE len(n) WHEN 9 THEN [n[4]] WHEN 10 THEN [n[4], n[6], n[7]] ELSE n[3:5] END AS gauges,
           if(list_count(gauges) = len(gauges), kind, NULL) AS sound_kind
    FROM split
)
SELECT topic, partition_id, msg_offset, make_timestamp(epoch_us(ts)) AS ts, msg_key AS hostname, kind,
       CASE WHEN msg_value IS NULL THEN 'null_value' WHEN kind IS NULL THEN 'wrong_length'
            WHEN sound_kind IS NULL THEN 'bad_number' ELSE 'ok' END AS status,
       if(sound_kind = 'cpu', gauges[1], NULL) AS cpuPercent,
       if(sound_kind = 'memory', gauges[1], NULL) AS freeMemory,
       if(sound_kind = 'memory', gauges[2], NULL) AS usedMemory,
       if(sound_kind = 'memory', gauges[3], NULL) AS memoryPercent,
       if(sound_kind = 'diskio', gauges[1], NULL) AS tps,
       if(sound_kind = 'diskio', gauges[2], NULL) AS rtps,
       if(sound_kind = 'diskio', gauges[3], NULL) AS wtps,
       if(sound_kind = 'netio', gauges[1], NULL) AS rxpck,
       if(sound_kind = 'netio', gauges[2], NULL) AS rxkb,
       if(sound_kind = 'netio', gauges[3], NULL) AS txkb
FROM classified
