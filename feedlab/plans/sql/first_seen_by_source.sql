SELECT user_id, source, min(date) AS first_date
FROM (
  SELECT user_id, source, CAST("time" AS DATE) AS date FROM feed_actions
  WHERE CAST("time" AS DATE) BETWEEN DATE '2025-04-15' - 120 AND DATE '2025-04-15' - 1
  UNION ALL
  SELECT user_id, source, CAST("time" AS DATE) AS date FROM message_actions
  WHERE CAST("time" AS DATE) BETWEEN DATE '2025-04-15' - 120 AND DATE '2025-04-15' - 1) a
GROUP BY user_id, source
