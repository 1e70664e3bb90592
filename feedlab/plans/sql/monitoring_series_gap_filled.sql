WITH 
fb AS (
  SELECT time_bucket(INTERVAL 15 MINUTE, "time") AS ts,
         count(DISTINCT user_id) AS users_feed,
         count(*) FILTER (WHERE action = 'view') AS views,
         count(*) FILTER (WHERE action = 'like') AS likes
  FROM feed_actions WHERE "time" >= TIMESTAMP '2025-04-11 00:00:00' AND "time" < TIMESTAMP '2025-04-12 12:00:00' GROUP BY 1)
,
mb AS (
  SELECT time_bucket(INTERVAL 15 MINUTE, "time") AS ts,
         count(DISTINCT user_id) AS users_messages, count(*) AS messages,
         count(DISTINCT receiver_id) AS recipients,
         count(*) FILTER (WHERE source = 'organic') AS messages_organic,
         count(*) FILTER (WHERE source = 'ads') AS messages_ads,
         count(*) FILTER (WHERE os = 'iOS') AS messages_ios,
         count(*) FILTER (WHERE os = 'Android') AS messages_android
  FROM message_actions WHERE "time" >= TIMESTAMP '2025-04-11 00:00:00' AND "time" < TIMESTAMP '2025-04-12 12:00:00' GROUP BY 1)
,
grid AS (SELECT unnest(generate_series(TIMESTAMP '2025-04-11 00:00:00', TIMESTAMP '2025-04-12 11:45:00', INTERVAL 15 MINUTE)) AS ts)
SELECT grid.ts, CAST(coalesce(users_feed, 0) AS BIGINT) AS users_feed, CAST(coalesce(views, 0) AS BIGINT) AS views, CAST(coalesce(likes, 0) AS BIGINT) AS likes, CAST(coalesce(users_messages, 0) AS BIGINT) AS users_messages, CAST(coalesce(messages, 0) AS BIGINT) AS messages, CAST(coalesce(recipients, 0) AS BIGINT) AS recipients, CAST(coalesce(messages_organic, 0) AS BIGINT) AS messages_organic, CAST(coalesce(messages_ads, 0) AS BIGINT) AS messages_ads, CAST(coalesce(messages_ios, 0) AS BIGINT) AS messages_ios, CAST(coalesce(messages_android, 0) AS BIGINT) AS messages_android
FROM grid LEFT JOIN fb ON grid.ts = fb.ts LEFT JOIN mb ON grid.ts = mb.ts
