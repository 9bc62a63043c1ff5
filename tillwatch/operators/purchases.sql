-- Who bought what on which day.
-- uses: valid_days
SELECT DISTINCT h.user_name, l.product_id, d.day
FROM order_lines l
JOIN order_headers h ON h.order_id = l.order_id AND h.order_date = l.order_date
JOIN valid_days d ON d.day_text = l.order_date
WHERE h.user_name IS NOT NULL AND l.product_id IS NOT NULL
