SELECT CAST("time" AS DATE) AS event_date, receiver_id AS user_id,
       count(*) AS messages_received,
       count(DISTINCT user_id) AS users_received
FROM message_actions
WHERE receiver_id IS NOT NULL
GROUP BY ALL
