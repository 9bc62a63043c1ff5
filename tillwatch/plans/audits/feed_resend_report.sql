-- The messages that repeat an earlier one of the same feed, day and sender.
-- uses: ingest_order_messages, ingest_login_messages, ingest_registration_messages, ingest_host_messages
WITH sent AS (
    SELECT 'order' AS feed, * FROM order_messages
    UNION ALL SELECT 'login', * FROM login_messages
    UNION ALL SELECT 'registration', * FROM registration_messages
    UNION ALL SELECT 'host', * FROM host_messages
),
checked AS (
    SELECT 'order' AS feed, topic, partition_id, msg_offset, status FROM ingest_order_messages
    UNION ALL SELECT 'login', topic, partition_id, msg_offset, status FROM ingest_login_messages
    UNION ALL SELECT 'registration', topic, partition_id, msg_offset, status FROM ingest_registration_messages
    UNION ALL SELECT 'host', topic, partition_id, msg_offset, status FROM ingest_host_messages
),
dated AS (
    SELECT *, strftime(make_timestamp(epoch_us(ts)), '%Y%m%d')::BIGINT AS date
    FROM sent JOIN checked USING (feed, topic, partition_id, msg_offset)
    WHERE msg_value <> ''
),
numbered AS (
    SELECT feed, date, row_number() OVER same AS copy,
           if(status = 'ok', (epoch_us(ts) - epoch_us(min(ts) OVER same)) / 1e6, 0) AS delay
    FROM dated
    WINDOW same AS (PARTITION BY feed, date, msg_key, msg_value ORDER BY ts)
)
SELECT feed, date, count(*) AS messages, count(*) FILTER (copy > 1) AS resent, resent / messages AS resent_share,
       max(copy) AS most_copies, max(delay) AS longest_delay_seconds
FROM numbered
GROUP BY feed, date
