-- The day and the 30-second window of each order message.
SELECT topic, partition_id, msg_offset, ts, strftime(ts, '%Y%m%d')::BIGINT AS date,
       strftime(time_bucket(INTERVAL 30 SECOND, ts), '%Y%m%d%H%M%S')::BIGINT AS time
FROM (SELECT * REPLACE (make_timestamp(epoch_us(ts)) AS ts) FROM order_messages)
