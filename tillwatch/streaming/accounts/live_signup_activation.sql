-- Each sign-up with the user's logins in the next 30 minutes.
-- uses: feed_registrations, feed_logins
SELECT r.topic, r.partition_id, r.msg_offset, r.user_name, r.ts AS registered_at, count(l.ts) AS logins,
       min(l.ts) AS first_login_at
FROM feed_registrations r
LEFT JOIN feed_logins l ON l.user_name = r.user_name AND l.ts BETWEEN r.ts AND r.ts + INTERVAL 30 MINUTE
GROUP BY ALL
