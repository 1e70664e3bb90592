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
  WHERE (e.start_date, e.end_date) IN (SELECT (start_date, end_date) FROM experiments WHERE exp_id = 2)
  GROUP BY ALL)
, grid AS (SELECT i FROM range(0, 2001) g(i)),
k AS (SELECT exp_id, CAST(sum(likes) AS DOUBLE) / NULLIF(sum(views), 0) AS k FROM units WHERE role = 'control' GROUP BY exp_id),
vals AS (
  SELECT exp_id, 'ctr' AS metric, role, ctr AS v FROM units
  UNION ALL
  SELECT u.exp_id, 'linearized_likes', u.role, u.likes - k.k * u.views FROM units u JOIN k USING (exp_id)),
stats AS (
  SELECT exp_id, metric, count(v) FILTER (WHERE role = 'control') AS n_c, count(v) FILTER (WHERE role = 'treatment') AS n_t,
         avg(v) FILTER (WHERE role = 'control') AS m_c, avg(v) FILTER (WHERE role = 'treatment') AS m_t,
         var_samp(v) FILTER (WHERE role = 'control') / count(v) FILTER (WHERE role = 'control') AS e_c,
         var_samp(v) FILTER (WHERE role = 'treatment') / count(v) FILTER (WHERE role = 'treatment') AS e_t
  FROM vals WHERE v IS NOT NULL GROUP BY exp_id, metric),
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

SELECT exp_id, metric, n_c AS n_a, n_t AS n_b, t, df, p_value, coalesce(p_value < 0.05, false) AS reject FROM tp
