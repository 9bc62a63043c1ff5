-- Mean gauges per 5 seconds, host and kind.
-- uses: host_samples
SELECT strftime(time_bucket(INTERVAL 5 SECOND, ts), '%Y%m%d%H%M%S')::BIGINT AS time, hostname, kind,
       avg(COLUMNS(* EXCLUDE (topic, partition_id, msg_offset, ts, hostname, kind)))
FROM host_samples
GROUP BY ALL
