-- The orders with a line and a header on one day, under their smallest client.
-- uses: matched_lines
SELECT TRY_CAST(order_date AS BIGINT) AS date, order_id, min(client) AS client FROM matched_lines GROUP BY ALL
