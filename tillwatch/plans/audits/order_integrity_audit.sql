-- Every fault of every order and day.
-- uses: valid_days
WITH lines AS (
    SELECT order_id, date, count(*) AS line_rows,
           count(cart_position) > count(DISTINCT cart_position) AS shares_position,
           bool_or(productid IS NULL) AS unpriced
    FROM order_lines JOIN valid_days ON day_text = order_date
    LEFT JOIN (SELECT DISTINCT productid FROM products WHERE price IS NOT NULL) ON productid = product_id
    WHERE order_id IS NOT NULL
    GROUP BY ALL
),
headers AS (
    SELECT order_id, date, count(*) AS header_rows, count(DISTINCT [client]) AS clients
    FROM order_headers JOIN valid_days ON day_text = order_date
    WHERE order_id IS NOT NULL
    GROUP BY ALL
),
orders AS (
    SELECT *, order_id IN (SELECT order_id FROM headers) AS headed FROM lines FULL JOIN headers USING (order_id, date)
),
faults AS (
    SELECT date AS order_date, order_id, unnest([
               if(NOT headed, 'no_header', NULL), if(headed AND header_rows IS NULL, 'header_on_other_day', NULL),
               if(line_rows IS NULL, 'no_lines', NULL), if(header_rows > 1, 'repeated_header', NULL),
               if(clients > 1, 'conflicting_client', NULL), if(shares_position, 'repeated_position', NULL),
               if(unpriced, 'unpriced_line', NULL)
           ]) AS fault,
           coalesce(line_rows, 0) AS line_rows, coalesce(header_rows, 0) AS header_rows
    FROM orders
)
SELECT * FROM faults WHERE fault IS NOT NULL
