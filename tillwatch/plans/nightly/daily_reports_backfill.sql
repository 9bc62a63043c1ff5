-- All four nightly reports for every day of the history.
-- uses: valid_days, daily_order_counts, daily_revenue, active_user_history, registration_history, podium_history
WITH days AS (
    SELECT strftime(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)), '%Y%m%d')::BIGINT AS date
    FROM valid_days
),
figures AS (
    SELECT * EXCLUDE (distinct_users)
    FROM days
    LEFT JOIN daily_order_counts USING (date)
    LEFT JOIN daily_revenue USING (date)
    LEFT JOIN active_user_history USING (date)
    LEFT JOIN registration_history USING (date)
)
SELECT f.*,
       coalesce(first_product, '') AS first_product, coalesce(first_sells, 0) AS first_sells,
       coalesce(second_product, '') AS second_product, coalesce(second_sells, 0) AS second_sells,
       coalesce(third_product, '') AS third_product, coalesce(third_sells, 0) AS third_sells
FROM (SELECT coalesce(COLUMNS(*), 0) FROM figures) f LEFT JOIN podium_history USING (date)
