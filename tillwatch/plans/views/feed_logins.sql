-- The logins that didn't fail.
-- uses: account_events
SELECT user_name, client, written_date, ts
FROM account_events
WHERE upper(log_level) <> 'ERROR' AND upper(log_action) = 'LOGIN'
