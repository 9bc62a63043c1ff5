-- The sales fact table.
-- uses: sales_facts
SELECT date AS order_date, order_id, product_id, cart_position, user_name, client, platform, category,
       price::DOUBLE AS price
FROM sales_facts
