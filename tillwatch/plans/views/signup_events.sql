-- The sign-up messages of 17 tokens.
-- uses: ingest_registration_messages
SELECT topic, partition_id, msg_offset, user_name, log_level, client, ts
FROM ingest_registration_messages
WHERE status = 'ok'
