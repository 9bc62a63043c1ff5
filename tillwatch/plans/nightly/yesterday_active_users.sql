-- Distinct INFO rows and distinct names on the day before the trial run date.
SELECT 20240313::BIGINT AS date, count(*) AS dau, count(DISTINCT user_name) AS distinct_users
FROM (SELECT DISTINCT * FROM logins WHERE login_date = '20240313' AND log_level = 'INFO')
