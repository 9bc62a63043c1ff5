-- Every pair of a line and a header of its order on the same valid day.
-- uses: valid_days
SELECT order_id, order_date, product_id, cart_position, user_name, client
FROM order_lines JOIN order_headers USING (order_id, order_date) JOIN valid_days ON day_text = order_date
