WITH 
mb AS (
  SELECT time_bucket(INTERVAL 15 MINUTE, "time") AS ts,
         count(DISTINCT user_id) AS users_messages, count(*) AS messages,
         count(DISTINCT receiver_id) AS recipients,
         count(*) FILTER (WHERE source = 'organic') AS messages_organic,
         count(*) FILTER (WHERE source = 'ads') AS messages_ads,
         count(*) FILTER (WHERE os = 'iOS') AS messages_ios,
         count(*) FILTER (WHERE os = 'Android') AS messages_android
  FROM message_actions WHERE "time" >= TIMESTAMP '2025-04-30 00:00:00' AND "time" < TIMESTAMP '2025-05-01 14:30:00' GROUP BY 1)
SELECT * FROM mb
