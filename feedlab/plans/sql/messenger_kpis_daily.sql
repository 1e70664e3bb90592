SELECT CAST("time" AS DATE) AS date,
       count(DISTINCT user_id) AS dau_messages,
       count(*) AS messages,
       count(DISTINCT receiver_id) AS recipients,
       CAST(count(*) AS DOUBLE) / NULLIF(count(DISTINCT user_id), 0) AS messages_per_user,
       CAST(count(DISTINCT receiver_id) AS DOUBLE) / NULLIF(count(DISTINCT user_id), 0) AS recipients_per_user
FROM message_actions 
GROUP BY ALL
