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
    SELECT CAST("time" AS DATE) AS date, user_id, os, source, gender FROM feed_actions WHERE CAST("time" AS DATE) BETWEEN DATE '2025-04-15' - 7 AND DATE '2025-04-15' - 1
    UNION ALL
    SELECT CAST("time" AS DATE) AS date, user_id, os, source, gender FROM message_actions WHERE CAST("time" AS DATE) BETWEEN DATE '2025-04-15' - 7 AND DATE '2025-04-15' - 1) a
  GROUP BY date, user_id) f
GROUP BY date
), nu AS (
SELECT first_date AS date, count(DISTINCT user_id) AS new_users,
       count(DISTINCT CASE WHEN source = 'ads' THEN user_id END) AS new_users_ads,
       count(DISTINCT CASE WHEN source = 'organic' THEN user_id END) AS new_users_organic
FROM (
SELECT user_id, source, min(date) AS first_date
FROM (
  SELECT user_id, source, CAST("time" AS DATE) AS date FROM feed_actions
  WHERE CAST("time" AS DATE) BETWEEN DATE '2025-04-15' - 120 AND DATE '2025-04-15' - 1
  UNION ALL
  SELECT user_id, source, CAST("time" AS DATE) AS date FROM message_actions
  WHERE CAST("time" AS DATE) BETWEEN DATE '2025-04-15' - 120 AND DATE '2025-04-15' - 1) a
GROUP BY user_id, source
) s
WHERE first_date BETWEEN DATE '2025-04-15' - 7 AND DATE '2025-04-15' - 1
GROUP BY first_date
), fk AS (
SELECT CAST("time" AS DATE) AS date,
       count(DISTINCT post_id) AS posts,
       count(*) FILTER (WHERE action = 'view') AS views,
       count(*) FILTER (WHERE action = 'like') AS likes,
       count(*) FILTER (WHERE action = 'view') + count(*) FILTER (WHERE action = 'like') AS reactions,
       count(DISTINCT user_id) AS dau,
       100.0 * CAST(count(*) FILTER (WHERE action = 'like') AS DOUBLE) / NULLIF(count(*) FILTER (WHERE action = 'view'), 0) AS ctr,
       CAST(count(*) FILTER (WHERE action = 'like') AS DOUBLE) / NULLIF(count(DISTINCT user_id), 0) AS likes_per_user
FROM feed_actions WHERE CAST("time" AS DATE) BETWEEN DATE '2025-04-15' - 7 AND DATE '2025-04-15' - 1
GROUP BY ALL
), mk AS (
SELECT CAST("time" AS DATE) AS date,
       count(DISTINCT user_id) AS dau_messages,
       count(*) AS messages,
       count(DISTINCT receiver_id) AS recipients,
       CAST(count(*) AS DOUBLE) / NULLIF(count(DISTINCT user_id), 0) AS messages_per_user,
       CAST(count(DISTINCT receiver_id) AS DOUBLE) / NULLIF(count(DISTINCT user_id), 0) AS recipients_per_user
FROM message_actions WHERE CAST("time" AS DATE) BETWEEN DATE '2025-04-15' - 7 AND DATE '2025-04-15' - 1
GROUP BY ALL
)
SELECT coalesce(aud.date, nu.date, fk.date, mk.date) AS date, CAST(coalesce(users, 0) AS BIGINT) AS users, CAST(coalesce(users_ios, 0) AS BIGINT) AS users_ios, CAST(coalesce(users_android, 0) AS BIGINT) AS users_android, CAST(coalesce(users_ads, 0) AS BIGINT) AS users_ads, CAST(coalesce(users_organic, 0) AS BIGINT) AS users_organic, CAST(coalesce(gender_0, 0) AS BIGINT) AS gender_0, CAST(coalesce(gender_1, 0) AS BIGINT) AS gender_1, CAST(coalesce(new_users, 0) AS BIGINT) AS new_users, CAST(coalesce(new_users_ads, 0) AS BIGINT) AS new_users_ads, CAST(coalesce(new_users_organic, 0) AS BIGINT) AS new_users_organic, CAST(coalesce(posts, 0) AS BIGINT) AS posts, CAST(coalesce(views, 0) AS BIGINT) AS views, CAST(coalesce(likes, 0) AS BIGINT) AS likes, CAST(coalesce(reactions, 0) AS BIGINT) AS reactions, CAST(coalesce(dau, 0) AS BIGINT) AS dau, ctr, likes_per_user, CAST(coalesce(dau_messages, 0) AS BIGINT) AS dau_messages, CAST(coalesce(messages, 0) AS BIGINT) AS messages, CAST(coalesce(recipients, 0) AS BIGINT) AS recipients, messages_per_user, recipients_per_user
FROM aud FULL JOIN nu ON aud.date = nu.date
FULL JOIN fk ON coalesce(aud.date, nu.date) = fk.date
FULL JOIN mk ON coalesce(aud.date, nu.date, fk.date) = mk.date
