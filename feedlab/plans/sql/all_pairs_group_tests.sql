WITH win AS (SELECT start_date, end_date FROM experiments WHERE exp_id = 2),
units AS (
  SELECT f.exp_group, f.user_id,
         CAST(count(*) FILTER (WHERE f.action = 'like') AS DOUBLE) / NULLIF(count(*) FILTER (WHERE f.action = 'view'), 0) AS ctr
  FROM feed_actions f, win
  WHERE CAST(f."time" AS DATE) BETWEEN win.start_date AND win.end_date AND f.exp_group IS NOT NULL
  GROUP BY ALL),
groups AS (SELECT DISTINCT exp_group FROM units),
pairs AS (SELECT a.exp_group AS group_a, b.exp_group AS group_b FROM groups a JOIN groups b ON a.exp_group < b.exp_group),
vals AS (
  SELECT p.group_a, p.group_b, CASE WHEN u.exp_group = p.group_a THEN 'control' ELSE 'treatment' END AS role, u.ctr AS v
  FROM units u JOIN pairs p ON u.exp_group IN (p.group_a, p.group_b)),
grid AS (SELECT i FROM range(0, 2001) g(i)),
stats AS (
  SELECT group_a, group_b, count(v) FILTER (WHERE role = 'control') AS n_c, count(v) FILTER (WHERE role = 'treatment') AS n_t,
         avg(v) FILTER (WHERE role = 'control') AS m_c, avg(v) FILTER (WHERE role = 'treatment') AS m_t,
         var_samp(v) FILTER (WHERE role = 'control') / count(v) FILTER (WHERE role = 'control') AS e_c,
         var_samp(v) FILTER (WHERE role = 'treatment') / count(v) FILTER (WHERE role = 'treatment') AS e_t
  FROM vals WHERE v IS NOT NULL GROUP BY group_a, group_b),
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
  SELECT t.group_a, t.group_b, sum(CAST((SELECT count(*) FROM rv c WHERE c.role = 'control' AND c.group_a = t.group_a AND c.group_b = t.group_b AND c.v < t.v) AS DOUBLE)
                 + 0.5 * CAST((SELECT count(*) FROM rv c WHERE c.role = 'control' AND c.group_a = t.group_a AND c.group_b = t.group_b AND c.v = t.v) AS DOUBLE)) AS u
  FROM rv t WHERE t.role = 'treatment' GROUP BY t.group_a, t.group_b),
sizes AS (
  SELECT group_a, group_b, count(*) FILTER (WHERE role = 'control') AS n_c, count(*) FILTER (WHERE role = 'treatment') AS n_t
  FROM rv GROUP BY group_a, group_b),
ties AS (SELECT group_a, group_b, sum(pow(c, 3) - c) AS ties FROM (SELECT group_a, group_b, v, CAST(count(*) AS DOUBLE) AS c FROM rv GROUP BY group_a, group_b, v) x GROUP BY group_a, group_b),
mw AS (
  SELECT s.*, coalesce(u.u, 0.0) AS u,
         CASE WHEN s.n_c > 0 AND s.n_t > 0
                   AND s.n_c * s.n_t / 12.0 * (s.n_c + s.n_t + 1 - x.ties / ((s.n_c + s.n_t) * (s.n_c + s.n_t - 1.0))) > 0
              THEN (abs(coalesce(u.u, 0.0) - s.n_c * s.n_t / 2.0) - 0.5)
                   / sqrt(s.n_c * s.n_t / 12.0 * (s.n_c + s.n_t + 1 - x.ties / ((s.n_c + s.n_t) * (s.n_c + s.n_t - 1.0)))) END AS z
  FROM sizes s LEFT JOIN u USING (group_a, group_b) LEFT JOIN ties x USING (group_a, group_b)),
mp AS (SELECT *, CASE WHEN z IS NULL THEN NULL WHEN z <= 0 THEN 1.0 ELSE greatest(0.0, 1.0 - 2.0 * (z / 2000.0 / 3.0) * (
      SELECT sum(CASE WHEN i = 0 OR i = 2000 THEN 1 WHEN i % 2 = 1 THEN 4 ELSE 2 END
                 * exp(-0.5 * pow(i * z / 2000.0, 2)) / sqrt(2 * pi()))
      FROM grid)) END AS p_value FROM mw)

SELECT group_a, group_b, 'ttest_ctr' AS method, n_c AS n_a, n_t AS n_b, t AS statistic, p_value, coalesce(p_value < 0.05, false) AS reject FROM tp
UNION ALL
SELECT group_a, group_b, 'mannwhitney_ctr', n_c, n_t, u, p_value, coalesce(p_value < 0.05, false) FROM mp
