-- The messages of each expected login partition in every 10 seconds that have any message.
WITH stamped AS (
    SELECT strftime(time_bucket(INTERVAL 10 SECOND, make_timestamp(epoch_us(ts))), '%Y%m%d%H%M%S')::BIGINT AS time,
           topic, partition_id, msg_offset
    FROM login_messages
)
SELECT time, topic, partition_id, count(msg_offset) AS messages, count(msg_offset) = 0 AS is_empty
FROM (SELECT DISTINCT time, 'login' AS feed FROM stamped)
JOIN topic_partitions USING (feed)
LEFT JOIN stamped USING (time, topic, partition_id)
GROUP BY ALL
