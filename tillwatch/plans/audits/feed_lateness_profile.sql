-- How far each partition's messages lie behind the latest one delivered before them.
WITH arrivals AS (
    SELECT 'order' AS feed, topic, partition_id, msg_offset, epoch_us(ts) AS sent FROM order_messages
    UNION ALL SELECT 'login', topic, partition_id, msg_offset, epoch_us(ts) FROM login_messages
    UNION ALL SELECT 'registration', topic, partition_id, msg_offset, epoch_us(ts) FROM registration_messages
    UNION ALL SELECT 'host', topic, partition_id, msg_offset, epoch_us(ts) FROM host_messages
),
lateness AS (
    SELECT *, (max(sent) OVER (PARTITION BY feed, topic, partition_id ORDER BY msg_offset) - sent) / 1e6 AS behind
    FROM arrivals
)
SELECT feed, topic, partition_id, count(*) AS messages,
       count(*) / sum(count(*)) OVER (PARTITION BY feed, topic) AS topic_share,
       count(*) FILTER (behind > 0) AS late_messages, count(*) FILTER (behind > 600) AS over_ten_minutes,
       list(behind ORDER BY behind)[(count(*) * 99 + 99) // 100] AS p99_seconds, max(behind) AS max_seconds
FROM lateness
GROUP BY feed, topic, partition_id
