-- The order lines after each order and position's newest usable message has replaced its rows.
-- uses: ingest_order_messages
WITH winners AS (
    SELECT order_id, product_id, cart_position, strftime(ts, '%Y%m%d') AS order_date
    FROM ingest_order_messages
    WHERE order_id <> '' AND product_id <> '' AND cart_position IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY order_id, cart_position ORDER BY ts DESC, topic DESC, partition_id DESC, msg_offset DESC
    ) = 1
)
SELECT order_id, product_id, cart_position, order_date, 'kept' AS origin
FROM order_lines ANTI JOIN winners USING (order_id, cart_position)
UNION ALL SELECT *, 'replaced' FROM winners SEMI JOIN order_lines USING (order_id, cart_position)
UNION ALL SELECT *, 'inserted' FROM winners ANTI JOIN order_lines USING (order_id, cart_position)
