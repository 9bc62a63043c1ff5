-- The day in New York of each login message.
SELECT topic, partition_id, msg_offset, ts,
       strftime(timezone('America/New_York', timezone('UTC', ts)), '%Y%m%d')::BIGINT AS date
FROM (SELECT * REPLACE (make_timestamp(epoch_us(ts)) AS ts) FROM login_messages)
