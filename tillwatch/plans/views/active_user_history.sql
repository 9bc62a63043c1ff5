-- Distinct INFO rows and distinct names for every day from the first login to the last.
-- uses: valid_days
WITH counted AS (SELECT DISTINCT * FROM logins JOIN valid_days ON day_text = login_date WHERE log_level = 'INFO'),
days AS (SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day FROM counted)
SELECT strftime(day, '%Y%m%d')::BIGINT AS date, count(log_level) AS dau, count(DISTINCT user_name) AS distinct_users
FROM days LEFT JOIN counted USING (day)
GROUP BY day
