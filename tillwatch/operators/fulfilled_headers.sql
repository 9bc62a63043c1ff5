-- The headers that name a user and whose order has a line on the same day.
-- uses: valid_days
SELECT h.user_name, h.client, d.day, d.date
FROM order_headers h
JOIN valid_days d ON d.day_text = h.order_date
WHERE h.user_name IS NOT NULL
  AND EXISTS (SELECT 1 FROM order_lines l WHERE l.order_id = h.order_id AND l.order_date = h.order_date)
