-- The order messages with at least three fields.
-- uses: order_fields
SELECT fields[1] AS order_id, fields[2] AS product_id, fields[3] AS position,
       if(regexp_full_match(fields[3], '[0-9]{1,9}'), TRY_CAST(fields[3] AS INT), NULL) AS cart_position, ts
FROM order_fields
WHERE len(fields) >= 3
