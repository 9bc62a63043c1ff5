-- Every combination of a line, a same-day header and a price row. ``money`` is what it adds to revenue.
-- uses: valid_days
SELECT d.day, d.date, strftime(date_trunc('week', d.day), '%Y%m%d')::BIGINT AS week,
       l.order_id, l.product_id, l.cart_position, h.user_name, h.client,
       CASE WHEN h.client IN ('pc', 'iOS') THEN h.client ELSE 'android' END AS platform,
       p.category, p.price, coalesce(p.price, 0) AS money
FROM order_lines l
JOIN order_headers h ON h.order_id = l.order_id AND h.order_date = l.order_date
JOIN products p ON p.productid = l.product_id
JOIN valid_days d ON d.day_text = l.order_date
