-- One row per sample and gauge.
-- uses: host_samples
SELECT topic, partition_id, msg_offset, ts, hostname, kind, gauge, reading
FROM host_samples
UNPIVOT (reading FOR gauge IN (cpuPercent, freeMemory, usedMemory, memoryPercent, tps, rtps, wtps, rxpck, rxkb, txkb))
