-- The same rows as the live check ends with.
-- uses: live_partition_activity
SELECT * FROM live_partition_activity
