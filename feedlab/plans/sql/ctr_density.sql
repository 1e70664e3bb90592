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
vals AS (SELECT exp_group, ctr AS v FROM units WHERE ctr IS NOT NULL),
stats AS (
  SELECT exp_group, count(*) AS n, stddev_samp(v) AS sd, min(v) AS lo, max(v) AS hi,
         stddev_samp(v) * pow(count(*), -0.2) AS h
  FROM vals GROUP BY exp_group HAVING count(*) >= 2 AND stddev_samp(v) > 0),
grid AS (
  SELECT exp_group, n, h, CAST(p AS INTEGER) AS point, lo + (hi - lo) * (p - 1) / 199.0 AS x
  FROM stats, range(1, 201) t(p))
SELECT g.exp_group, g.point, g.x, sum(exp(-0.5 * pow((g.x - v.v) / g.h, 2))) / (g.n * g.h * sqrt(2 * pi())) AS density
FROM grid g JOIN vals v ON g.exp_group = v.exp_group
GROUP BY g.exp_group, g.point, g.x, g.n, g.h
