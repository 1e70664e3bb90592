WITH 
units AS (
  SELECT e.exp_id, f.exp_group, f.user_id,
         CASE WHEN f.exp_group = e.control_group THEN 'control' ELSE 'treatment' END AS role,
         count(*) FILTER (WHERE f.action = 'like') AS likes,
         count(*) FILTER (WHERE f.action = 'view') AS views,
         CAST(count(*) FILTER (WHERE f.action = 'like') AS DOUBLE) / NULLIF(count(*) FILTER (WHERE f.action = 'view'), 0) AS ctr
  FROM feed_actions f JOIN experiments e
    ON CAST(f."time" AS DATE) BETWEEN e.start_date AND e.end_date
   AND f.exp_group IN (e.control_group, e.treatment_group)
  WHERE e.exp_id = 2
  GROUP BY ALL)
, grid AS (SELECT i FROM range(0, 2001) g(i)), vals AS (SELECT role, ctr AS v FROM units),
rv AS (SELECT * FROM vals WHERE v IS NOT NULL),
u AS (
  SELECT sum(CAST((SELECT count(*) FROM rv c WHERE c.role = 'control' AND TRUE AND c.v < t.v) AS DOUBLE)
                 + 0.5 * CAST((SELECT count(*) FROM rv c WHERE c.role = 'control' AND TRUE AND c.v = t.v) AS DOUBLE)) AS u
  FROM rv t WHERE t.role = 'treatment' ),
sizes AS (
  SELECT count(*) FILTER (WHERE role = 'control') AS n_c, count(*) FILTER (WHERE role = 'treatment') AS n_t
  FROM rv ),
ties AS (SELECT sum(pow(c, 3) - c) AS ties FROM (SELECT v, CAST(count(*) AS DOUBLE) AS c FROM rv GROUP BY v) x ),
mw AS (
  SELECT s.*, coalesce(u.u, 0.0) AS u,
         CASE WHEN s.n_c > 0 AND s.n_t > 0
                   AND s.n_c * s.n_t / 12.0 * (s.n_c + s.n_t + 1 - x.ties / ((s.n_c + s.n_t) * (s.n_c + s.n_t - 1.0))) > 0
              THEN (abs(coalesce(u.u, 0.0) - s.n_c * s.n_t / 2.0) - 0.5)
                   / sqrt(s.n_c * s.n_t / 12.0 * (s.n_c + s.n_t + 1 - x.ties / ((s.n_c + s.n_t) * (s.n_c + s.n_t - 1.0)))) END AS z
  FROM sizes s LEFT JOIN u ON TRUE LEFT JOIN ties x ON TRUE),
mp AS (SELECT *, CASE WHEN z IS NULL THEN NULL WHEN z <= 0 THEN 1.0 ELSE greatest(0.0, 1.0 - 2.0 * (z / 2000.0 / 3.0) * (
      SELECT sum(CASE WHEN i = 0 OR i = 2000 THEN 1 WHEN i % 2 = 1 THEN 4 ELSE 2 END
                 * exp(-0.5 * pow(i * z / 2000.0, 2)) / sqrt(2 * pi()))
      FROM grid)) END AS p_value FROM mw)

SELECT n_c AS n_control, n_t AS n_treatment, u, z, p_value, coalesce(p_value < 0.05, false) AS reject FROM mp
