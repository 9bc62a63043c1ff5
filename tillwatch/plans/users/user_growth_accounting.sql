-- Each week's users by whether and when they were active before.
-- uses: active_days
WITH active AS (SELECT DISTINCT user_name, date_trunc('week', day)::DATE AS monday FROM active_days),
linked AS (
    SELECT monday, monday - lag(monday) OVER history AS since, lead(monday) OVER history - monday AS until_next
    FROM active
    WINDOW history AS (PARTITION BY user_name ORDER BY monday)
),
moves AS (
    SELECT monday, CASE WHEN since IS NULL THEN 'new' WHEN since = 7 THEN 'retained' ELSE 'returning' END AS move
    FROM linked
    UNION ALL SELECT monday + 7, 'lost' FROM linked WHERE until_next IS DISTINCT FROM 7
),
weeks AS (SELECT unnest(generate_series(min(monday), max(monday), INTERVAL 7 DAY))::DATE AS monday FROM active)
SELECT strftime(monday, '%Y%m%d')::BIGINT AS week, count(*) FILTER (move <> 'lost') AS active_users,
       count(*) FILTER (move = 'new') AS new_users, count(*) FILTER (move = 'retained') AS retained_users,
       count(*) FILTER (move = 'returning') AS returning_users, count(*) FILTER (move = 'lost') AS lost_users
FROM weeks LEFT JOIN moves USING (monday)
GROUP BY monday
