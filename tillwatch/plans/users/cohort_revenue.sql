-- Each cohort's revenue by weeks since sign-up.
-- uses: cohorts, sales_facts
WITH aged AS (
    SELECT *, ((day - cohort_day) // 7)::INT AS age_weeks
    FROM cohorts JOIN sales_facts USING (user_name)
    WHERE day >= cohort_day
)
SELECT cohort, age_weeks, cohort_size, count(DISTINCT user_name) AS buyers, sum(money)::DOUBLE AS money_sum,
       (sum(sum(money)) OVER (PARTITION BY cohort ORDER BY age_weeks))::DOUBLE / cohort_size AS value_per_user
FROM aged
GROUP BY cohort, age_weeks, cohort_size
