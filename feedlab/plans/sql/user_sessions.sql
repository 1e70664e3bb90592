WITH own AS (
    SELECT user_id, time, action, post_id, 0 AS message FROM feed_actions
    UNION ALL
    SELECT user_id, time, NULL, NULL, 1 FROM message_actions
), marked AS (
    SELECT *, CASE WHEN time - lag(time) OVER (PARTITION BY user_id ORDER BY time) <= INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS opens
    FROM own
), numbered AS (
    SELECT *, sum(opens) OVER (PARTITION BY user_id ORDER BY time) AS session FROM marked
)
SELECT user_id, min(time) AS session_start, max(time) AS session_end,
       date_diff('second', min(time), max(time)) AS seconds,
       count(*) AS actions,
       count(*) FILTER (WHERE action = 'view') AS views,
       count(*) FILTER (WHERE action = 'like') AS likes,
       count(DISTINCT post_id) AS posts,
       CAST(sum(message) AS BIGINT) AS messages
FROM numbered GROUP BY user_id, session
