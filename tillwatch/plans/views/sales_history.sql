-- The sales report of every trading day.
-- uses: trading_days, daily_order_counts, daily_revenue
SELECT coalesce(COLUMNS(*), 0)
FROM (SELECT * FROM trading_days LEFT JOIN daily_order_counts USING (date) LEFT JOIN daily_revenue USING (date))
