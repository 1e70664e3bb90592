WITH actions AS (
  SELECT CAST("time" AS DATE) AS date, user_id, os, source, gender FROM feed_actions
  UNION ALL
  SELECT CAST("time" AS DATE), user_id, os, source, gender FROM message_actions),
seen AS (
  SELECT DISTINCT date, user_id, unnest(['all', CASE os WHEN 'iOS' THEN 'ios' WHEN 'Android' THEN 'android' END,
    CASE source WHEN 'ads' THEN 'ads' WHEN 'organic' THEN 'organic' END,
    CASE gender WHEN 0 THEN 'gender_0' WHEN 1 THEN 'gender_1' END]) AS segment FROM actions),
grid AS (
  SELECT CAST(d AS DATE) AS date, segment
  FROM (SELECT unnest(generate_series(min(date), max(date), INTERVAL 1 DAY)) AS d FROM actions),
       (SELECT unnest(['all', 'ios', 'android', 'ads', 'organic', 'gender_0', 'gender_1']) AS segment))
SELECT g.date, g.segment,
       count(DISTINCT user_id) FILTER (s.date = g.date) AS dau,
       count(DISTINCT user_id) FILTER (s.date > g.date - 7) AS wau,
       count(DISTINCT user_id) AS mau,
       count(DISTINCT user_id) FILTER (s.date = g.date) / nullif(count(DISTINCT user_id), 0) AS stickiness
FROM grid g LEFT JOIN seen s ON s.segment = g.segment AND s.date BETWEEN g.date - 27 AND g.date
GROUP BY 1, 2
