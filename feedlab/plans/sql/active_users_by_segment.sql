SELECT date, count(*) AS users,
       CAST(sum(ios) AS BIGINT) AS users_ios, CAST(sum(android) AS BIGINT) AS users_android,
       CAST(sum(ads) AS BIGINT) AS users_ads, CAST(sum(organic) AS BIGINT) AS users_organic,
       CAST(sum(g0) AS BIGINT) AS gender_0, CAST(sum(g1) AS BIGINT) AS gender_1
FROM (
  SELECT date, user_id,
         max(CASE WHEN os = 'iOS' THEN 1 ELSE 0 END) AS ios, max(CASE WHEN os = 'Android' THEN 1 ELSE 0 END) AS android,
         max(CASE WHEN source = 'ads' THEN 1 ELSE 0 END) AS ads, max(CASE WHEN source = 'organic' THEN 1 ELSE 0 END) AS organic,
         max(CASE WHEN gender = 0 THEN 1 ELSE 0 END) AS g0, max(CASE WHEN gender = 1 THEN 1 ELSE 0 END) AS g1
  FROM (
    SELECT CAST("time" AS DATE) AS date, user_id, os, source, gender FROM feed_actions 
    UNION ALL
    SELECT CAST("time" AS DATE) AS date, user_id, os, source, gender FROM message_actions ) a
  GROUP BY date, user_id) f
GROUP BY date
