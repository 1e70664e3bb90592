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
  WHERE e.exp_id = 1
  GROUP BY ALL)
,
t AS (SELECT exp_group, user_id, likes, views, ctr FROM units),
r AS (SELECT count(*) AS n, count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM t)) AS dups FROM t)
SELECT 'exp_group' AS column_name, 'int' AS column_type, count(exp_group) AS non_null_count, count(DISTINCT exp_group) AS distinct_count,
       r.n - count(exp_group) AS null_count, CAST(r.n - count(exp_group) AS DOUBLE) / r.n AS null_share,
       CAST(min(exp_group) AS VARCHAR) AS min, CAST(max(exp_group) AS VARCHAR) AS max, avg(exp_group) AS mean,
       r.dups AS duplicate_rows, CAST(r.dups AS DOUBLE) / r.n AS duplicate_share
FROM t, r GROUP BY r.n, r.dups
UNION ALL
SELECT 'user_id' AS column_name, 'bigint' AS column_type, count(user_id) AS non_null_count, count(DISTINCT user_id) AS distinct_count,
       r.n - count(user_id) AS null_count, CAST(r.n - count(user_id) AS DOUBLE) / r.n AS null_share,
       CAST(min(user_id) AS VARCHAR) AS min, CAST(max(user_id) AS VARCHAR) AS max, avg(user_id) AS mean,
       r.dups AS duplicate_rows, CAST(r.dups AS DOUBLE) / r.n AS duplicate_share
FROM t, r GROUP BY r.n, r.dups
UNION ALL
SELECT 'likes' AS column_name, 'bigint' AS column_type, count(likes) AS non_null_count, count(DISTINCT likes) AS distinct_count,
       r.n - count(likes) AS null_count, CAST(r.n - count(likes) AS DOUBLE) / r.n AS null_share,
       CAST(min(likes) AS VARCHAR) AS min, CAST(max(likes) AS VARCHAR) AS max, avg(likes) AS mean,
       r.dups AS duplicate_rows, CAST(r.dups AS DOUBLE) / r.n AS duplicate_share
FROM t, r GROUP BY r.n, r.dups
UNION ALL
SELECT 'views' AS column_name, 'bigint' AS column_type, count(views) AS non_null_count, count(DISTINCT views) AS distinct_count,
       r.n - count(views) AS null_count, CAST(r.n - count(views) AS DOUBLE) / r.n AS null_share,
       CAST(min(views) AS VARCHAR) AS min, CAST(max(views) AS VARCHAR) AS max, avg(views) AS mean,
       r.dups AS duplicate_rows, CAST(r.dups AS DOUBLE) / r.n AS duplicate_share
FROM t, r GROUP BY r.n, r.dups
UNION ALL
SELECT 'ctr' AS column_name, 'double' AS column_type, count(ctr) AS non_null_count, count(DISTINCT ctr) AS distinct_count,
       r.n - count(ctr) AS null_count, CAST(r.n - count(ctr) AS DOUBLE) / r.n AS null_share,
       CAST(min(ctr) AS VARCHAR) AS min, CAST(max(ctr) AS VARCHAR) AS max, avg(ctr) AS mean,
       r.dups AS duplicate_rows, CAST(r.dups AS DOUBLE) / r.n AS duplicate_share
FROM t, r GROUP BY r.n, r.dups
