-- Every login message with its status and, if it is sound, its fields.
-- uses: log_tokens
SELECT topic, partition_id, msg_offset, ts, strftime(ts, '%Y%m%d')::BIGINT AS login_date,
       CASE WHEN tokens IS NULL THEN 'null_value' WHEN len(tokens) = 16 THEN 'ok' ELSE 'wrong_length' END AS status,
       if(status = 'ok', tokens[15], NULL) AS user_name,
       if(status = 'ok', tokens[9], NULL) AS log_level,
       if(status = 'ok', tokens[11], NULL) AS log_action,
       if(status = 'ok', tokens[16], NULL) AS client,
       status = 'ok' AND upper(log_level) <> 'ERROR' AND upper(log_action) = 'LOGIN' AS successful
FROM log_tokens
WHERE feed = 'login'
