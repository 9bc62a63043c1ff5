-- Each product's lines with an order id, per day.
-- uses: valid_days
SELECT date, product_id, count(order_id) AS sells
FROM order_lines JOIN valid_days ON day_text = order_date
WHERE product_id IS NOT NULL
GROUP BY ALL
