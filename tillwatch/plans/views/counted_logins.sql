-- The login rows of level INFO.
SELECT user_name, log_level, log_action, client, login_date FROM logins WHERE log_level = 'INFO'
