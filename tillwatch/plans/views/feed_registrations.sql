-- The sign-ups that didn't fail.
-- uses: ingest_registration_messages
SELECT topic, partition_id, msg_offset, user_name, client, ts FROM ingest_registration_messages WHERE successful
