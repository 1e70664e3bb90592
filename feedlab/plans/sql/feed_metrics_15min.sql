WITH 
fb AS (
  SELECT time_bucket(INTERVAL 15 MINUTE, "time") AS ts,
         count(DISTINCT user_id) AS users_feed,
         count(*) FILTER (WHERE action = 'view') AS views,
         count(*) FILTER (WHERE action = 'like') AS likes
  FROM feed_actions WHERE "time" >= TIMESTAMP '2025-04-30 00:00:00' AND "time" < TIMESTAMP '2025-05-01 14:30:00' GROUP BY 1)
SELECT ts, CAST(ts AS DATE) AS date, strftime(ts, '%H:%M') AS hm, users_feed, views, likes FROM fb
