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
SELECT exp_group, count(*) AS users FROM units GROUP BY exp_group
