WITH fk AS (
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
long AS (
  UNPIVOT (SELECT date, CAST(posts AS DOUBLE) AS posts, CAST(views AS DOUBLE) AS views, CAST(likes AS DOUBLE) AS likes, CAST(reactions AS DOUBLE) AS reactions, CAST(dau AS DOUBLE) AS dau, CAST(ctr AS DOUBLE) AS ctr, CAST(likes_per_user AS DOUBLE) AS likes_per_user FROM fk) ON posts, views, likes, reactions, dau, ctr, likes_per_user INTO NAME metric VALUE value
  UNION ALL
  UNPIVOT (SELECT date, CAST(dau_messages AS DOUBLE) AS dau_messages, CAST(messages AS DOUBLE) AS messages, CAST(recipients AS DOUBLE) AS recipients, CAST(messages_per_user AS DOUBLE) AS messages_per_user, CAST(recipients_per_user AS DOUBLE) AS recipients_per_user FROM mk) ON dau_messages, messages, recipients, messages_per_user, recipients_per_user INTO NAME metric VALUE value),
chg AS (
  SELECT c.date, c.metric, c.value, p.value AS previous_value,
         CASE WHEN p.value <> 0 THEN (c.value - p.value) / p.value END AS change
  FROM long c LEFT JOIN long p ON p.metric = c.metric AND p.date = c.date - 1)
SELECT date, metric, value, previous_value, change,
       CASE WHEN change > 0 THEN 'up' WHEN change < 0 THEN 'down' ELSE 'flat' END AS direction
FROM chg
