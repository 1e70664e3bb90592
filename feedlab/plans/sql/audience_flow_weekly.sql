WITH uw AS (
    SELECT DISTINCT user_id, CAST(date_trunc('week', time) AS DATE) AS week
    FROM (SELECT user_id, time FROM feed_actions UNION ALL SELECT user_id, time FROM message_actions)
), firsts AS (
    SELECT user_id, min(week) AS first_week FROM uw GROUP BY user_id
), weeks AS (
    SELECT CAST(unnest(generate_series(min(week), max(week), INTERVAL 7 DAY)) AS DATE) AS week FROM uw
), present AS (
    SELECT u.week, count(*) AS active,
           count(*) FILTER (WHERE f.first_week = u.week) AS new_users,
           count(*) FILTER (WHERE p.user_id IS NOT NULL) AS retained
    FROM uw u JOIN firsts f USING (user_id)
    LEFT JOIN uw p ON p.user_id = u.user_id AND p.week = u.week - 7
    GROUP BY u.week
), gone AS (
    SELECT u.week + 7 AS week, count(*) AS left_users
    FROM uw u LEFT JOIN uw n ON n.user_id = u.user_id AND n.week = u.week + 7
    WHERE n.user_id IS NULL
    GROUP BY u.week
)
SELECT w.week, coalesce(active, 0) AS active, coalesce(new_users, 0) AS new_users,
       coalesce(retained, 0) AS retained, coalesce(active - new_users - retained, 0) AS returned,
       coalesce(left_users, 0) AS left_users
FROM weeks w LEFT JOIN present p ON p.week = w.week LEFT JOIN gone g ON g.week = w.week
