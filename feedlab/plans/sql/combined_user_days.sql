SELECT DISTINCT 'feed' AS log, CAST("time" AS DATE) AS date, user_id, os, source, gender FROM feed_actions
UNION ALL
SELECT DISTINCT 'messages' AS log, CAST("time" AS DATE) AS date, user_id, os, source, gender FROM message_actions
