SELECT 'feed' AS log, CAST("time" AS DATE) AS event_date, user_id, post_id, CAST(NULL AS BIGINT) AS receiver_id, action, "time",
       gender, age, os, source, exp_group, received_at
FROM feed_actions
WHERE user_id IS NOT NULL AND post_id IS NOT NULL AND "time" IS NOT NULL AND action IN ('view', 'like')
UNION ALL
SELECT 'messages', CAST("time" AS DATE), user_id, CAST(NULL AS BIGINT), receiver_id, CAST(NULL AS VARCHAR), "time",
       gender, age, os, source, CAST(NULL AS INTEGER), received_at
FROM message_actions
WHERE user_id IS NOT NULL AND "time" IS NOT NULL AND receiver_id IS NOT NULL
