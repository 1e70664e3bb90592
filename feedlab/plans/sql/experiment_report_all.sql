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
  
  GROUP BY ALL)
, grid AS (SELECT i FROM range(0, 2001) g(i)), vals AS (SELECT exp_id, role, ctr AS v FROM units),
stats AS (
  SELECT exp_id, count(v) FILTER (WHERE role = 'control') AS n_c, count(v) FILTER (WHERE role = 'treatment') AS n_t,
         avg(v) FILTER (WHERE role = 'control') AS m_c, avg(v) FILTER (WHERE role = 'treatment') AS m_t,
         var_samp(v) FILTER (WHERE role = 'control') / count(v) FILTER (WHERE role = 'control') AS e_c,
         var_samp(v) FILTER (WHERE role = 'treatment') / count(v) FILTER (WHERE role = 'treatment') AS e_t
  FROM vals WHERE v IS NOT NULL GROUP BY exp_id),
tt AS (
  SELECT *,
         CASE WHEN n_c >= 2 AND n_t >= 2 AND e_c + e_t > 0 THEN (m_t - m_c) / sqrt(e_c + e_t) END AS t,
         CASE WHEN n_c >= 2 AND n_t >= 2 AND e_c + e_t > 0
              THEN pow(e_c + e_t, 2) / (pow(e_c, 2) / (n_c - 1) + pow(e_t, 2) / (n_t - 1)) END AS df
  FROM stats),
tp AS (SELECT *, CASE WHEN t IS NULL THEN NULL ELSE greatest(0.0, 1.0 - 2.0 * (abs(t) / 2000.0 / 3.0) * (
      SELECT sum(CASE WHEN i = 0 OR i = 2000 THEN 1 WHEN i % 2 = 1 THEN 4 ELSE 2 END
                 * exp(lgamma((df + 1) / 2) - lgamma(df / 2)) / sqrt(df * pi())
                 * pow(1 + pow(i * abs(t) / 2000.0, 2) / df, -(df + 1) / 2))
      FROM grid)) END AS p_value FROM tt)
,
rv AS (SELECT * FROM vals WHERE v IS NOT NULL),
u AS (
  SELECT t.exp_id, sum(CAST((SELECT count(*) FROM rv c WHERE c.role = 'control' AND c.exp_id = t.exp_id AND c.v < t.v) AS DOUBLE)
                 + 0.5 * CAST((SELECT count(*) FROM rv c WHERE c.role = 'control' AND c.exp_id = t.exp_id AND c.v = t.v) AS DOUBLE)) AS u
  FROM rv t WHERE t.role = 'treatment' GROUP BY t.exp_id),
sizes AS (
  SELECT exp_id, count(*) FILTER (WHERE role = 'control') AS n_c, count(*) FILTER (WHERE role = 'treatment') AS n_t
  FROM rv GROUP BY exp_id),
ties AS (SELECT exp_id, sum(pow(c, 3) - c) AS ties FROM (SELECT exp_id, v, CAST(count(*) AS DOUBLE) AS c FROM rv GROUP BY exp_id, v) x GROUP BY exp_id),
mw AS (
  SELECT s.*, coalesce(u.u, 0.0) AS u,
         CASE WHEN s.n_c > 0 AND s.n_t > 0
                   AND s.n_c * s.n_t / 12.0 * (s.n_c + s.n_t + 1 - x.ties / ((s.n_c + s.n_t) * (s.n_c + s.n_t - 1.0))) > 0
              THEN (abs(coalesce(u.u, 0.0) - s.n_c * s.n_t / 2.0) - 0.5)
                   / sqrt(s.n_c * s.n_t / 12.0 * (s.n_c + s.n_t + 1 - x.ties / ((s.n_c + s.n_t) * (s.n_c + s.n_t - 1.0)))) END AS z
  FROM sizes s LEFT JOIN u USING (exp_id) LEFT JOIN ties x USING (exp_id)),
mp AS (SELECT *, CASE WHEN z IS NULL THEN NULL WHEN z <= 0 THEN 1.0 ELSE greatest(0.0, 1.0 - 2.0 * (z / 2000.0 / 3.0) * (
      SELECT sum(CASE WHEN i = 0 OR i = 2000 THEN 1 WHEN i % 2 = 1 THEN 4 ELSE 2 END
                 * exp(-0.5 * pow(i * z / 2000.0, 2)) / sqrt(2 * pi()))
      FROM grid)) END AS p_value FROM mw)
,
res AS (
  SELECT exp_id, 'ttest_ctr' AS method, n_c, n_t, t AS statistic, p_value FROM tp
  UNION ALL
  SELECT exp_id, 'mannwhitney_ctr', n_c, n_t, u, p_value FROM mp)
SELECT e.exp_id, m.method, coalesce(r.n_c, 0) AS n_a, coalesce(r.n_t, 0) AS n_b,
       CASE WHEN coalesce(r.n_c, 0) + coalesce(r.n_t, 0) > 0 THEN r.statistic END AS statistic,
       r.p_value, coalesce(r.p_value < 0.05, false) AS reject
FROM experiments e CROSS JOIN (VALUES ('ttest_ctr'), ('mannwhitney_ctr')) m(method)
LEFT JOIN res r ON r.exp_id = e.exp_id AND r.method = m.method
