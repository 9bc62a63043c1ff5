-- The CPU part of the host monitor.
-- uses: live_host_monitor
SELECT hostname, time, cpuPercent FROM live_host_monitor WHERE kind = 'cpu'
