SELECT 'feed' AS log, CAST("time" AS DATE) AS event_date, user_id, post_id, CAST(NULL AS BIGINT) AS receiver_id, action, "time",
       gender, age, os, source, exp_group, min(received_at) AS received_at
FROM feed_actions GROUP BY ALL
UNION ALL
SELECT 'messages', CAST("time" AS DATE), user_id, NULL, receiver_id, NULL, "time", gender, age, os, source, NULL, min(received_at)
FROM message_actions GROUP BY ALL
