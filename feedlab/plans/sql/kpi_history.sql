WITH aud AS (
SELECT date, count(*) AS users,
       CAST(sum(ios) AS BIGINT) AS users_ios, CAST(sum(android) AS BIGINT) AS users_android,
       CAST(sum(ads) AS BIGINT) AS users_ads, CAST(sum(organic) AS BIGINT) AS users_organic,
       CAST(sum(g0) AS BIGINT) AS gender_0, CAST(sum(g1) AS BIGINT) AS gender_1
FROM (
  SELECT date, user_id,
         max(CASE WHEN os = 'iOS' THEN 1 ELSE 0 END) AS ios, max(CASE WHEN os = 'Android' THEN 1 ELSE 0 END) AS android,
         max(CASE WHEN source = 'ads' THEN 1 ELSE 0 END) AS ads, max(CASE WHEN source = 'organic' THEN 1 ELSE 0 END) AS organic,
         max(CASE WHEN gender = 0 THEN 1 ELSE 0 END) AS g0, max(CASE WHEN gender = 1 THEN 1 ELSE 0 END) AS g1
  FROM (
    SELECT CAST("time" AS DATE) AS date, user_id, os, source, gender FROM feed_actions 
    UNION ALL
    SELECT CAST("time" AS DATE) AS date, user_id, os, source, gender FROM message_actions ) a
  GROUP BY date, user_id) f
GROUP BY date
), fk AS (
SELECT CAST("time" AS DATE) AS date,
       count(DISTINCT post_id) AS posts,
       count(*) FILTER (WHERE action = 'view') AS views,
       count(*) FILTER (WHERE action = 'like') AS likes,
       count(*) FILTER (WHERE action = 'view') + count(*) FILTER (WHERE action = 'like') AS reactions,
       count(DISTINCT user_id) AS dau,
       100.0 * CAST(count(*) FILTER (WHERE action = 'like') AS DOUBLE) / NULLIF(count(*) FILTER (WHERE action = 'view'), 0) AS ctr,
       CAST(count(*) FILTER (WHERE action = 'like') AS DOUBLE) / NULLIF(count(DISTINCT user_id), 0) AS likes_per_user
FROM feed_actions 
GROUP BY ALL
), mk AS (
SELECT CAST("time" AS DATE) AS date,
       count(DISTINCT user_id) AS dau_messages,
       count(*) AS messages,
       count(DISTINCT receiver_id) AS recipients,
       CAST(count(*) AS DOUBLE) / NULLIF(count(DISTINCT user_id), 0) AS messages_per_user,
       CAST(count(DISTINCT receiver_id) AS DOUBLE) / NULLIF(count(DISTINCT user_id), 0) AS recipients_per_user
FROM message_actions 
GROUP BY ALL
),
days AS (
  SELECT DISTINCT user_id, source, CAST("time" AS DATE) AS date FROM feed_actions
  UNION
  SELECT DISTINCT user_id, source, CAST("time" AS DATE) AS date FROM message_actions),
marked AS (
  SELECT user_id, source, date, lag(date) OVER (PARTITION BY user_id, source ORDER BY date) AS prev FROM days),
nu AS (
  SELECT date, count(DISTINCT user_id) AS new_users,
         count(DISTINCT CASE WHEN source = 'ads' THEN user_id END) AS new_users_ads,
         count(DISTINCT CASE WHEN source = 'organic' THEN user_id END) AS new_users_organic
  FROM marked WHERE prev IS NULL OR date - prev >= 120 GROUP BY date)
SELECT aud.date, users, users_ios, users_android, users_ads, users_organic, gender_0, gender_1, new_users, new_users_ads, new_users_organic, posts, views, likes, reactions, dau, ctr, likes_per_user, dau_messages, messages, recipients, messages_per_user, recipients_per_user
FROM aud JOIN nu ON aud.date = nu.date JOIN fk ON aud.date = fk.date JOIN mk ON aud.date = mk.date
