WITH 
fb AS (
  SELECT time_bucket(INTERVAL 15 MINUTE, "time") AS ts,
         count(DISTINCT user_id) AS users_feed,
         count(*) FILTER (WHERE action = 'view') AS views,
         count(*) FILTER (WHERE action = 'like') AS likes
  FROM feed_actions WHERE "time" >= TIMESTAMP '2025-04-30 00:00:00' AND "time" < TIMESTAMP '2025-05-01 14:30:00' GROUP BY 1)
,
mb AS (
  SELECT time_bucket(INTERVAL 15 MINUTE, "time") AS ts,
         count(DISTINCT user_id) AS users_messages, count(*) AS messages,
         count(DISTINCT receiver_id) AS recipients,
         count(*) FILTER (WHERE source = 'organic') AS messages_organic,
         count(*) FILTER (WHERE source = 'ads') AS messages_ads,
         count(*) FILTER (WHERE os = 'iOS') AS messages_ios,
         count(*) FILTER (WHERE os = 'Android') AS messages_android
  FROM message_actions WHERE "time" >= TIMESTAMP '2025-04-30 00:00:00' AND "time" < TIMESTAMP '2025-05-01 14:30:00' GROUP BY 1)
,
series AS (SELECT fb.ts, CAST(fb.ts AS DATE) AS date, strftime(fb.ts, '%H:%M') AS hm, users_feed, views, likes, users_messages, messages, recipients, messages_organic, messages_ads, messages_ios, messages_android FROM fb JOIN mb ON fb.ts = mb.ts)
SELECT * FROM series
