-- Each cohort's active users on each later day.
-- uses: cohorts, active_days
WITH ages AS (
    SELECT cohort, cohort_size, unnest(generate_series(0, (SELECT max(day) FROM active_days) - cohort_day)) AS age
    FROM (SELECT DISTINCT cohort, cohort_day, cohort_size FROM cohorts)
),
visits AS (SELECT cohort, day - cohort_day AS age, user_name FROM cohorts JOIN active_days USING (user_name))
SELECT cohort, age::INT AS age_days, cohort_size, count(user_name) AS retained, retained / cohort_size AS retention
FROM ages LEFT JOIN visits USING (cohort, age)
GROUP BY cohort, age, cohort_size
