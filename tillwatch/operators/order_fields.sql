-- Each order message with its comma fields. Times are UTC.
SELECT topic, partition_id, msg_offset, make_timestamp(epoch_us(ts)) AS ts,
       string_split(rtrim(msg_value, ','), ',') AS fields
FROM order_messages
