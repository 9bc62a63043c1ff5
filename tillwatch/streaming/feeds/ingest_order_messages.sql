-- Every order message with its status and, if it is sound, its fields.
-- uses: order_fields
SELECT topic, partition_id, msg_offset, ts, strftime(ts, '%Y%m%d')::BIGINT AS order_date,
       CASE WHEN fields IS NULL THEN 'null_value' WHEN len(fields) < 3 THEN 'wrong_length' ELSE 'ok' END AS status,
       if(status = 'ok', fields[1], NULL) AS order_id,
       if(status = 'ok', fields[2], NULL) AS product_id,
       if(regexp_full_match(fields[3], '[0-9]{1,9}'), TRY_CAST(fields[3] AS INT), NULL) AS cart_position
FROM order_fields
