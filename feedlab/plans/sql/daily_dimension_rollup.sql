WITH 
feed AS (
  SELECT CAST("time" AS DATE) AS event_date, user_id, gender, age, os,
         count(*) FILTER (WHERE action = 'view') AS views,
         count(*) FILTER (WHERE action = 'like') AS likes
  FROM feed_actions WHERE CAST("time" AS DATE) = DATE '2025-04-14' GROUP BY ALL)
,
sent AS (
  SELECT CAST("time" AS DATE) AS event_date, user_id,
         count(receiver_id) AS messages_sent, count(DISTINCT receiver_id) AS users_sent
  FROM message_actions WHERE CAST("time" AS DATE) = DATE '2025-04-14' GROUP BY ALL),
received AS (
  SELECT CAST("time" AS DATE) AS event_date, receiver_id AS user_id,
         count(*) AS messages_received, count(DISTINCT user_id) AS users_received
  FROM message_actions WHERE receiver_id IS NOT NULL AND CAST("time" AS DATE) = DATE '2025-04-14' GROUP BY ALL),
msg AS (
  SELECT s.event_date, s.user_id,
         coalesce(s.messages_sent, 0) AS messages_sent, coalesce(s.users_sent, 0) AS users_sent,
         coalesce(r.messages_received, 0) AS messages_received, coalesce(r.users_received, 0) AS users_received
  FROM sent s LEFT JOIN received r ON s.event_date = r.event_date AND s.user_id = r.user_id)
,
daily AS (
  SELECT coalesce(f.event_date, m.event_date) AS event_date, coalesce(f.user_id, m.user_id) AS user_id,
         f.gender, f.age, f.os,
         CAST(coalesce(f.views, 0) AS BIGINT) AS views, CAST(coalesce(f.likes, 0) AS BIGINT) AS likes,
         CAST(coalesce(m.messages_received, 0) AS BIGINT) AS messages_received,
         CAST(coalesce(m.messages_sent, 0) AS BIGINT) AS messages_sent,
         CAST(coalesce(m.users_received, 0) AS BIGINT) AS users_received,
         CAST(coalesce(m.users_sent, 0) AS BIGINT) AS users_sent
  FROM feed f FULL JOIN msg m ON f.event_date = m.event_date AND f.user_id = m.user_id)
,
long AS (
  SELECT event_date, 'gender' AS dimension, CAST(gender AS VARCHAR) AS dimension_value, views, likes, messages_received, messages_sent, users_received, users_sent FROM daily
  UNION ALL
  SELECT event_date, 'age', CAST(age AS VARCHAR), views, likes, messages_received, messages_sent, users_received, users_sent FROM daily
  UNION ALL
  SELECT event_date, 'os', os, views, likes, messages_received, messages_sent, users_received, users_sent FROM daily)
SELECT event_date, dimension, dimension_value,
       CAST(sum(views) AS BIGINT) AS views, CAST(sum(likes) AS BIGINT) AS likes,
       CAST(sum(messages_received) AS BIGINT) AS messages_received, CAST(sum(messages_sent) AS BIGINT) AS messages_sent,
       CAST(sum(users_received) AS BIGINT) AS users_received, CAST(sum(users_sent) AS BIGINT) AS users_sent
FROM long
WHERE dimension_value IS NOT NULL
GROUP BY event_date, dimension, dimension_value
