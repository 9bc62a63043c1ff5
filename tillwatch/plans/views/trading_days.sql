-- Every day from the first order line to the last.
-- uses: valid_days
SELECT strftime(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)), '%Y%m%d')::BIGINT AS date
FROM order_lines JOIN valid_days ON day_text = order_date
