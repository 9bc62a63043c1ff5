-- The order messages with at least two fields.
-- uses: order_fields
SELECT fields[2] AS product_id, ts FROM order_fields WHERE len(fields) >= 2
