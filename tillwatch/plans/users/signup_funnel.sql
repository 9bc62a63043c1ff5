-- How far each cohort's users get in their first 14 days.
-- uses: cohorts, active_days, fulfilled_headers
WITH activated AS (
    SELECT *, (
        SELECT min(day) FROM active_days a WHERE a.user_name = c.user_name AND day - cohort_day BETWEEN 0 AND 13
    ) AS first_day
    FROM cohorts c
),
users AS (
    SELECT *, (SELECT count(DISTINCT day) FROM fulfilled_headers h
               WHERE h.user_name = a.user_name AND day BETWEEN first_day AND cohort_day + 13) AS order_days
    FROM activated a
)
SELECT cohort, count(*) AS registered, count(first_day) AS activated,
       count(*) FILTER (order_days >= 1) AS ordered, count(*) FILTER (order_days >= 2) AS reordered
FROM users
GROUP BY cohort
