-- Each feed day's orders and revenue by the live and the nightly rules.
-- uses: order_feed_lines, live_order_totals, counted_orders, daily_revenue
WITH live AS (SELECT DISTINCT strftime(ts, '%Y%m%d')::BIGINT AS date, order_id, 1 AS in_live FROM order_feed_lines),
sides AS (
    SELECT date, count(in_live) AS live_orders, count(in_daily) AS daily_orders,
           count(*) - count(in_daily) AS only_live, count(*) - count(in_live) AS only_daily
    FROM live FULL JOIN (SELECT *, 1 AS in_daily FROM counted_orders) USING (date, order_id)
    GROUP BY date
),
documents AS (
    SELECT order_date AS date, sum(order_count)::BIGINT AS window_orders,
           sum(money_sum::DECIMAL(38, 2))::DOUBLE AS live_money
    FROM live_order_totals
    GROUP BY order_date
)
SELECT date, window_orders, live_orders, daily_orders, only_live, only_daily, live_money,
       coalesce(money_sum, 0) AS daily_money
FROM documents JOIN sides USING (date) LEFT JOIN daily_revenue USING (date)
