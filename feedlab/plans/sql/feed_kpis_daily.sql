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
