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
),
weekly AS (
  SELECT aud.date, users, users_ios, users_android, users_ads, users_organic, gender_0, gender_1, new_users, new_users_ads, new_users_organic, posts, views, likes, reactions, dau, ctr, likes_per_user, dau_messages, messages, recipients, messages_per_user, recipients_per_user
  FROM aud JOIN nu ON aud.date = nu.date JOIN fk ON aud.date = fk.date JOIN mk ON aud.date = mk.date)

SELECT date, metric, value FROM (
  UNPIVOT (SELECT date, CAST(users AS DOUBLE) AS users, CAST(users_ios AS DOUBLE) AS users_ios, CAST(users_android AS DOUBLE) AS users_android, CAST(users_ads AS DOUBLE) AS users_ads, CAST(users_organic AS DOUBLE) AS users_organic, CAST(gender_0 AS DOUBLE) AS gender_0, CAST(gender_1 AS DOUBLE) AS gender_1, CAST(new_users AS DOUBLE) AS new_users, CAST(new_users_ads AS DOUBLE) AS new_users_ads, CAST(new_users_organic AS DOUBLE) AS new_users_organic, CAST(posts AS DOUBLE) AS posts, CAST(views AS DOUBLE) AS views, CAST(likes AS DOUBLE) AS likes, CAST(reactions AS DOUBLE) AS reactions, CAST(dau AS DOUBLE) AS dau, CAST(ctr AS DOUBLE) AS ctr, CAST(likes_per_user AS DOUBLE) AS likes_per_user, CAST(dau_messages AS DOUBLE) AS dau_messages, CAST(messages AS DOUBLE) AS messages, CAST(recipients AS DOUBLE) AS recipients, CAST(messages_per_user AS DOUBLE) AS messages_per_user, CAST(recipients_per_user AS DOUBLE) AS recipients_per_user FROM weekly) ON users, users_ios, users_android, users_ads, users_organic, gender_0, gender_1, new_users, new_users_ads, new_users_organic, posts, views, likes, reactions, dau, ctr, likes_per_user, dau_messages, messages, recipients, messages_per_user, recipients_per_user INTO NAME metric VALUE value)
