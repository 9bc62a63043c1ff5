-- The days on which each user was active.
-- uses: valid_days
SELECT DISTINCT user_name, day
FROM logins JOIN valid_days ON day_text = login_date
WHERE log_level = 'INFO' AND user_name IS NOT NULL
