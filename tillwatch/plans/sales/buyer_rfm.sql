-- Each buyer's scores, from the number of buyers who are strictly worse.
-- uses: sales_facts
WITH buyers AS (
    SELECT user_name, (max(max(day)) OVER () - max(day))::INT AS recency_days, count(DISTINCT order_id) AS order_count,
           sum(money) AS spent, count(*) OVER () AS n
    FROM sales_facts
    WHERE user_name IS NOT NULL
    GROUP BY user_name
)
SELECT user_name, recency_days, order_count, spent::DOUBLE AS money_sum,
       (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // n)::INT AS r_score,
       (1 + 5 * (rank() OVER (ORDER BY order_count) - 1) // n)::INT AS f_score,
       (1 + 5 * (rank() OVER (ORDER BY spent) - 1) // n)::INT AS m_score
FROM buyers
