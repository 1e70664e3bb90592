WITH own AS (
    SELECT user_id, time, received_at, gender, age, os, source, exp_group, action FROM feed_actions
    UNION ALL
    SELECT user_id, time, received_at, gender, age, os, source, NULL, NULL FROM message_actions
), seen AS (
    SELECT user_id,
           first(gender ORDER BY time DESC, received_at DESC, gender DESC) FILTER (WHERE gender IS NOT NULL) AS gender,
           first(age ORDER BY time DESC, received_at DESC, age DESC) FILTER (WHERE age IS NOT NULL) AS age,
           first(os ORDER BY time DESC, received_at DESC, os DESC) FILTER (WHERE os IS NOT NULL) AS os,
           first(source ORDER BY time DESC, received_at DESC, source DESC) FILTER (WHERE source IS NOT NULL) AS source,
           first(exp_group ORDER BY time DESC, received_at DESC, exp_group DESC)
               FILTER (WHERE exp_group IS NOT NULL) AS exp_group,
           min(time) AS first_active, max(time) AS last_active,
           count(DISTINCT CAST(time AS DATE)) AS active_days,
           count(*) FILTER (WHERE action = 'view') AS views,
           count(*) FILTER (WHERE action = 'like') AS likes
    FROM own GROUP BY user_id
), sent AS (
    SELECT user_id, count(*) AS n FROM message_actions GROUP BY user_id
), received AS (
    SELECT receiver_id AS user_id, count(*) AS n FROM message_actions WHERE receiver_id IS NOT NULL GROUP BY receiver_id
)
SELECT coalesce(seen.user_id, received.user_id) AS user_id, gender, age, os, source, exp_group,
       first_active, last_active, coalesce(active_days, 0) AS active_days,
       coalesce(views, 0) AS views, coalesce(likes, 0) AS likes,
       coalesce(sent.n, 0) AS messages_sent, coalesce(received.n, 0) AS messages_received
FROM seen FULL JOIN received ON received.user_id = seen.user_id
LEFT JOIN sent ON sent.user_id = seen.user_id
