-- The day of each user's first registration, and how many users share it.
-- uses: valid_days
SELECT user_name, min(day) AS cohort_day, min(date) AS cohort, count(*) OVER (PARTITION BY min(day)) AS cohort_size
FROM registrations JOIN valid_days ON day_text = reg_time
WHERE log_level = 'INFO' AND user_name IS NOT NULL
GROUP BY user_name
