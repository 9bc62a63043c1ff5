-- The order lines of the day before the trial run date.
SELECT order_id, product_id, cart_position, order_date FROM order_lines WHERE order_date = '20240313'
