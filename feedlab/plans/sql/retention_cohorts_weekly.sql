WITH logs AS (
    SELECT user_id, CAST(date_trunc('week', time) AS DATE) AS week, source FROM feed_actions
    UNION ALL
    SELECT user_id, CAST(date_trunc('week', time) AS DATE), source FROM message_actions
), firsts AS (
    SELECT user_id, min(week) AS cohort_week FROM logs GROUP BY user_id
), members AS (
    SELECT 'all' AS channel, user_id, cohort_week FROM firsts
    UNION ALL
    SELECT DISTINCT l.source, f.user_id, f.cohort_week
    FROM firsts f JOIN logs l ON l.user_id = f.user_id AND l.week = f.cohort_week
    WHERE l.source IN ('ads', 'organic')
), sizes AS (
    SELECT channel, cohort_week, count(*) AS users FROM members GROUP BY ALL
), grid AS (
    SELECT s.*, unnest(range(0, 1 + (SELECT max(week) - s.cohort_week FROM logs) // 7)) AS week_number FROM sizes s
), back AS (
    SELECT m.channel, m.cohort_week, (u.week - m.cohort_week) // 7 AS week_number, count(*) AS active
    FROM members m JOIN (SELECT DISTINCT user_id, week FROM logs) u USING (user_id)
    GROUP BY ALL
)
SELECT channel, cohort_week, week_number, users, coalesce(active, 0) AS active,
       coalesce(active, 0) / CAST(users AS DOUBLE) AS retention
FROM grid LEFT JOIN back USING (channel, cohort_week, week_number)
