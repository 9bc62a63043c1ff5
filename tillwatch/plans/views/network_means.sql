-- The network part of the host monitor.
-- uses: live_host_monitor
SELECT hostname, time, rxpck, rxkb, txkb FROM live_host_monitor WHERE kind = 'netio'
