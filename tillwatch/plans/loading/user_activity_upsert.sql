-- Each user's profile over all days.
-- uses: valid_days, cohorts
WITH activity AS (
    SELECT user_name, min(date) AS first_day, max(date) AS last_day, count(DISTINCT date) AS days, count(*) AS logins
    FROM logins JOIN valid_days ON day_text = login_date
    WHERE log_level = 'INFO' AND user_name IS NOT NULL
    GROUP BY user_name
)
SELECT user_name, cohort AS registered_day, first_day AS first_active_day, last_day AS last_active_day,
       coalesce(days, 0) AS active_days, coalesce(logins, 0) AS login_rows
FROM activity FULL JOIN cohorts USING (user_name)
