-- The login messages of 16 tokens.
-- uses: log_tokens
SELECT tokens[15] AS user_name, tokens[9] AS log_level, tokens[11] AS log_action, tokens[16] AS client,
       tokens[1] AS written_date, ts
FROM log_tokens
WHERE feed = 'login' AND len(tokens) = 16
