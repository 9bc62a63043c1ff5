-- Distinct users in the 1, 7 and 30 days ending on each day.
-- uses: active_days
WITH days AS (SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS today FROM active_days)
SELECT strftime(today, '%Y%m%d')::BIGINT AS date,
       count(DISTINCT user_name) FILTER (day = today) AS dau,
       count(DISTINCT user_name) FILTER (day > today - 7) AS wau,
       count(DISTINCT user_name) AS mau, dau / nullif(mau, 0) AS stickiness
FROM days LEFT JOIN active_days ON day BETWEEN today - 29 AND today
GROUP BY today
