-- Every pair of a line and a price row of its product.
SELECT product_id, order_id, cart_position, order_date, category, price::DOUBLE AS price
FROM order_lines JOIN products ON productid = product_id
