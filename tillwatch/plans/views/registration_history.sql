-- INFO rows for every day from the first registration to the last.
-- uses: valid_days
WITH counted AS (SELECT * FROM registrations JOIN valid_days ON day_text = reg_time WHERE log_level = 'INFO'),
days AS (SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day FROM counted)
SELECT strftime(day, '%Y%m%d')::BIGINT AS date, count(log_level) AS regCnt
FROM days LEFT JOIN counted USING (day)
GROUP BY day
