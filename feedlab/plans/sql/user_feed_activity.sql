SELECT CAST("time" AS DATE) AS event_date, user_id, gender, age, os,
       CAST(count(*) FILTER (WHERE action = 'view') AS BIGINT) AS views,
       CAST(count(*) FILTER (WHERE action = 'like') AS BIGINT) AS likes
FROM feed_actions
GROUP BY ALL
