-- Each feed day's users and registrations by the live and the nightly rules.
-- uses: feed_logins, feed_registrations, active_days, active_user_history, registration_history
WITH live AS (SELECT DISTINCT ts::DATE AS day, user_name, 1 AS in_live FROM feed_logins),
sides AS (
    SELECT strftime(day, '%Y%m%d')::BIGINT AS date, count(in_live) AS live_dau,
           count(*) - count(in_daily) AS only_live, count(*) - count(in_live) AS only_daily
    FROM live FULL JOIN (SELECT *, 1 AS in_daily FROM active_days) USING (day, user_name)
    GROUP BY day
),
signups AS (
    SELECT strftime(ts, '%Y%m%d')::BIGINT AS date, count(*) AS live_registrations FROM feed_registrations GROUP BY ALL
),
figures AS (
    SELECT date, live_dau, dau AS daily_dau, distinct_users AS daily_users, only_live, only_daily,
           live_registrations, regCnt AS daily_registrations
    FROM sides FULL JOIN signups USING (date)
    LEFT JOIN active_user_history USING (date)
    LEFT JOIN registration_history USING (date)
    WHERE live_dau > 0 OR live_registrations > 0
)
SELECT coalesce(COLUMNS(*), 0) FROM figures
