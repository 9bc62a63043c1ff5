-- The order feed, unchanged.
SELECT topic, partition_id, msg_offset, make_timestamp(epoch_us(ts)) AS ts, msg_key, msg_value FROM order_messages
