-- Each day's revenue as repeated headers, prices and lines are removed in turn.
-- uses: valid_days, sales_facts
WITH headed AS (
    SELECT order_id, product_id, cart_position, date
    FROM order_lines SEMI JOIN order_headers USING (order_id, order_date) JOIN valid_days ON day_text = order_date
),
lowest AS (SELECT productid, min(price) AS price FROM products GROUP BY productid),
amounts AS (
    SELECT date, 0 AS step, price FROM sales_facts
    UNION ALL SELECT date, 1, price FROM headed JOIN products ON productid = product_id
    UNION ALL SELECT date, 2, price FROM headed JOIN lowest ON productid = product_id
    UNION ALL SELECT date, 3, price FROM (SELECT DISTINCT * FROM headed) JOIN lowest ON productid = product_id
)
SELECT date AS order_date,
       coalesce(sum(price) FILTER (step = 0), 0)::DOUBLE AS reported_money,
       coalesce(sum(price) FILTER (step = 1), 0)::DOUBLE AS one_header_money,
       coalesce(sum(price) FILTER (step = 2), 0)::DOUBLE AS one_price_money,
       coalesce(sum(price) FILTER (step = 3), 0)::DOUBLE AS clean_money
FROM amounts
GROUP BY date
