-- The disk part of the host monitor.
-- uses: live_host_monitor
SELECT hostname, time, tps, rtps, wtps FROM live_host_monitor WHERE kind = 'diskio'
