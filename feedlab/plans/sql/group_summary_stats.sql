WITH 
units AS (
  SELECT e.exp_id, f.exp_group, f.user_id,
         count(*) FILTER (WHERE f.action = 'like') AS likes,
         count(*) FILTER (WHERE f.action = 'view') AS views,
         CAST(count(*) FILTER (WHERE f.action = 'like') AS DOUBLE) / NULLIF(count(*) FILTER (WHERE f.action = 'view'), 0) AS ctr
  FROM feed_actions f JOIN experiments e
    ON CAST(f."time" AS DATE) BETWEEN e.start_date AND e.end_date
   AND f.exp_group IN (e.control_group, e.treatment_group)
  WHERE e.exp_id = 2
  GROUP BY e.exp_id, f.exp_group, f.user_id)
,
priors AS (SELECT exp_group, CAST(sum(likes) AS DOUBLE) / NULLIF(sum(views), 0) AS g FROM units GROUP BY exp_group),
smoothed AS (
  SELECT u.exp_group, u.user_id, u.likes, u.views, u.ctr, (u.likes + 5.0 * p.g) / (u.views + 5.0) AS smoothed_ctr
  FROM units u JOIN priors p USING (exp_group))

SELECT exp_group, metric, count(value) AS n, avg(value) AS mean, stddev_samp(value) AS stddev
FROM (SELECT exp_group, 'ctr' AS metric, ctr AS value FROM smoothed
      UNION ALL SELECT exp_group, 'smoothed_ctr', smoothed_ctr FROM smoothed) s
WHERE value IS NOT NULL
GROUP BY exp_group, metric
