-- The memory part of the host monitor.
-- uses: live_host_monitor
SELECT hostname, time, freeMemory, usedMemory, memoryPercent FROM live_host_monitor WHERE kind = 'memory'
