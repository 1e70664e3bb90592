WITH feed AS (
    SELECT *, CAST(time AS DATE) AS date,
           received_at < CAST(CAST(time AS DATE) AS TIMESTAMP) + INTERVAL 35 HOUR AS in_time
    FROM feed_actions
), msgs AS (
    SELECT *, CAST(time AS DATE) AS date,
           received_at < CAST(CAST(time AS DATE) AS TIMESTAMP) + INTERVAL 35 HOUR AS in_time
    FROM message_actions
), feed_cut AS (
    SELECT date, 'final' AS cut, post_id, user_id, action FROM feed
    UNION ALL SELECT date, 'reported', post_id, user_id, action FROM feed WHERE in_time
), msgs_cut AS (
    SELECT date, 'final' AS cut, user_id, receiver_id FROM msgs
    UNION ALL SELECT date, 'reported', user_id, receiver_id FROM msgs WHERE in_time
), f AS (
    SELECT date, cut, CAST(count(DISTINCT post_id) AS DOUBLE) AS posts,
           CAST(count(*) FILTER (WHERE action = 'view') AS DOUBLE) AS views,
           CAST(count(*) FILTER (WHERE action = 'like') AS DOUBLE) AS likes,
           CAST(count(DISTINCT user_id) AS DOUBLE) AS dau
    FROM feed_cut GROUP BY ALL
), m AS (
    SELECT date, cut, CAST(count(DISTINCT user_id) AS DOUBLE) AS senders, CAST(count(*) AS DOUBLE) AS messages,
           CAST(count(DISTINCT receiver_id) AS DOUBLE) AS recipients
    FROM msgs_cut GROUP BY ALL
), long AS (
    SELECT date, cut, 'posts' AS metric, posts AS value FROM f
    UNION ALL SELECT date, cut, 'views', views FROM f
    UNION ALL SELECT date, cut, 'likes', likes FROM f
    UNION ALL SELECT date, cut, 'reactions', views + likes FROM f
    UNION ALL SELECT date, cut, 'dau', dau FROM f
    UNION ALL SELECT date, cut, 'ctr', 100 * likes / nullif(views, 0) FROM f
    UNION ALL SELECT date, cut, 'likes_per_user', likes / nullif(dau, 0) FROM f
    UNION ALL SELECT date, cut, 'dau_messages', senders FROM m
    UNION ALL SELECT date, cut, 'messages', messages FROM m
    UNION ALL SELECT date, cut, 'recipients', recipients FROM m
    UNION ALL SELECT date, cut, 'messages_per_user', messages / nullif(senders, 0) FROM m
    UNION ALL SELECT date, cut, 'recipients_per_user', recipients / nullif(senders, 0) FROM m
)
SELECT a.date, a.metric, b.value AS reported, a.value AS final, a.value / nullif(b.value, 0) - 1 AS change
FROM long a LEFT JOIN long b ON b.date = a.date AND b.metric = a.metric AND b.cut = 'reported'
WHERE a.cut = 'final'
