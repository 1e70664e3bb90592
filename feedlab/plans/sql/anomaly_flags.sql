WITH 
fb AS (
  SELECT time_bucket(INTERVAL 15 MINUTE, "time") AS ts,
         count(DISTINCT user_id) AS users_feed,
         count(*) FILTER (WHERE action = 'view') AS views,
         count(*) FILTER (WHERE action = 'like') AS likes
  FROM feed_actions  GROUP BY 1)
,
mb AS (
  SELECT time_bucket(INTERVAL 15 MINUTE, "time") AS ts,
         count(DISTINCT user_id) AS users_messages, count(*) AS messages,
         count(DISTINCT receiver_id) AS recipients,
         count(*) FILTER (WHERE source = 'organic') AS messages_organic,
         count(*) FILTER (WHERE source = 'ads') AS messages_ads,
         count(*) FILTER (WHERE os = 'iOS') AS messages_ios,
         count(*) FILTER (WHERE os = 'Android') AS messages_android
  FROM message_actions  GROUP BY 1)
,
series AS (SELECT fb.ts, CAST(fb.ts AS DATE) AS date, strftime(fb.ts, '%H:%M') AS hm, users_feed, views, likes, users_messages, messages, recipients, messages_organic, messages_ads, messages_ios, messages_android FROM fb JOIN mb ON fb.ts = mb.ts)
,
long AS (UNPIVOT (SELECT ts, CAST(users_feed AS DOUBLE) AS users_feed, CAST(views AS DOUBLE) AS views, CAST(likes AS DOUBLE) AS likes, CAST(users_messages AS DOUBLE) AS users_messages, CAST(messages AS DOUBLE) AS messages, CAST(recipients AS DOUBLE) AS recipients, CAST(messages_organic AS DOUBLE) AS messages_organic, CAST(messages_ads AS DOUBLE) AS messages_ads, CAST(messages_ios AS DOUBLE) AS messages_ios, CAST(messages_android AS DOUBLE) AS messages_android FROM series) ON users_feed, views, likes, users_messages, messages, recipients, messages_organic, messages_ads, messages_ios, messages_android INTO NAME metric VALUE value),
q AS (
  SELECT ts, metric, value,
         CASE WHEN count(value) OVER w5 = 5 THEN quantile_cont(value, 0.25) OVER w5 END AS q25,
         CASE WHEN count(value) OVER w5 = 5 THEN quantile_cont(value, 0.75) OVER w5 END AS q75,
         lag(value) OVER (PARTITION BY metric ORDER BY ts) AS prev
  FROM long
  WINDOW w5 AS (PARTITION BY metric ORDER BY ts ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING)),
raw AS (SELECT *, q25 - 4 * (q75 - q25) AS raw_low, q75 + 4 * (q75 - q25) AS raw_up FROM q),
band AS (
  SELECT ts, metric, value, q25, q75,
         avg(raw_low) OVER s AS low, avg(raw_up) OVER s AS up,
         CASE WHEN prev <> 0 THEN abs(1 - value / prev) END AS deviation,
         row_number() OVER (PARTITION BY metric ORDER BY ts DESC) AS recency
  FROM raw
  WINDOW s AS (PARTITION BY metric ORDER BY ts ROWS BETWEEN 2 PRECEDING AND CURRENT ROW))
SELECT ts, metric, value, low, up, coalesce(value < low OR value > up, false) AS alert FROM band
