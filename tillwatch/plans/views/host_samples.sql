-- The sound host messages.
-- uses: ingest_host_messages
SELECT * EXCLUDE (status) FROM ingest_host_messages WHERE status = 'ok'
