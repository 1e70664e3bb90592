WITH 
sent AS (
  SELECT CAST("time" AS DATE) AS event_date, user_id,
         count(receiver_id) AS messages_sent, count(DISTINCT receiver_id) AS users_sent
  FROM message_actions  GROUP BY ALL),
received AS (
  SELECT CAST("time" AS DATE) AS event_date, receiver_id AS user_id,
         count(*) AS messages_received, count(DISTINCT user_id) AS users_received
  FROM message_actions WHERE receiver_id IS NOT NULL  GROUP BY ALL),
msg AS (
  SELECT s.event_date, s.user_id,
         coalesce(s.messages_sent, 0) AS messages_sent, coalesce(s.users_sent, 0) AS users_sent,
         coalesce(r.messages_received, 0) AS messages_received, coalesce(r.users_received, 0) AS users_received
  FROM sent s LEFT JOIN received r ON s.event_date = r.event_date AND s.user_id = r.user_id)

SELECT event_date, user_id, CAST(messages_sent AS BIGINT) AS messages_sent, CAST(users_sent AS BIGINT) AS users_sent,
       CAST(messages_received AS BIGINT) AS messages_received, CAST(users_received AS BIGINT) AS users_received
FROM msg
