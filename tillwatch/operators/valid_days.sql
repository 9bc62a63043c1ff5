-- The day texts of the dated tables that name a real date, with that date and its key.
SELECT day_text, try_strptime(day_text, '%Y%m%d')::DATE AS day, TRY_CAST(day_text AS BIGINT) AS date
FROM (
    SELECT order_date AS day_text FROM order_lines
    UNION SELECT order_date FROM order_headers
    UNION SELECT login_date FROM logins
    UNION SELECT reg_time FROM registrations
)
WHERE regexp_full_match(day_text, '[0-9]{8}') AND day_text >= '0001' AND try_strptime(day_text, '%Y%m%d') IS NOT NULL
