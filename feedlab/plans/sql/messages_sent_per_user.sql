SELECT CAST("time" AS DATE) AS event_date, user_id,
       count(receiver_id) AS messages_sent,
       count(DISTINCT receiver_id) AS users_sent
FROM message_actions
GROUP BY ALL
