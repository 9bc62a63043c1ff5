-- Each login and sign-up message with its tokens: split at commas, then spaces, then colons. Times are UTC.
WITH lines AS (
    SELECT 'login' AS feed, topic, partition_id, msg_offset, ts, msg_value FROM login_messages
    UNION ALL SELECT 'registration', topic, partition_id, msg_offset, ts, msg_value FROM registration_messages
),
at_commas AS (
    SELECT *, if(regexp_full_match(msg_value, ',+'), [], string_split(rtrim(msg_value, ','), ',')) AS pieces FROM lines
),
at_spaces AS (
    SELECT *, flatten([string_split(rtrim(p, ' '), ' ') FOR p IN pieces IF NOT regexp_full_match(p, ' +')]) AS words
    FROM at_commas
)
SELECT feed, topic, partition_id, msg_offset, make_timestamp(epoch_us(ts)) AS ts,
       flatten([string_split(rtrim(w, ':'), ':') FOR w IN words IF NOT regexp_full_match(w, ':+')]) AS tokens
FROM at_spaces
