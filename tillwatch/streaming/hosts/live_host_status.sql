-- Each host's latest reading of each gauge.
-- uses: host_readings
SELECT hostname, gauge, reading, ts AS sampled_at
FROM host_readings
WHERE hostname IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY hostname, gauge ORDER BY ts DESC, topic DESC, partition_id DESC, msg_offset DESC
) = 1
