SELECT 'feed_actions' AS table_name, 'user_id' AS column_name, 'bigint' AS column_type,
       count("user_id") AS non_null_count, count(DISTINCT "user_id") AS distinct_count,
       count(*) - count("user_id") AS null_count, CAST(count(*) - count("user_id") AS DOUBLE) / count(*) AS null_share,
       CAST(min("user_id") AS VARCHAR) AS min, CAST(max("user_id") AS VARCHAR) AS max, avg("user_id") AS mean,
       (SELECT count(*) FROM feed_actions) - (SELECT count(*) FROM (SELECT DISTINCT * FROM feed_actions)) AS duplicate_rows,
       CAST((SELECT count(*) FROM feed_actions) - (SELECT count(*) FROM (SELECT DISTINCT * FROM feed_actions)) AS DOUBLE) / (SELECT count(*) FROM feed_actions) AS duplicate_share
FROM feed_actions
UNION ALL
SELECT 'feed_actions' AS table_name, 'post_id' AS column_name, 'bigint' AS column_type,
       count("post_id") AS non_null_count, count(DISTINCT "post_id") AS distinct_count,
       count(*) - count("post_id") AS null_count, CAST(count(*) - count("post_id") AS DOUBLE) / count(*) AS null_share,
       CAST(min("post_id") AS VARCHAR) AS min, CAST(max("post_id") AS VARCHAR) AS max, avg("post_id") AS mean,
       (SELECT count(*) FROM feed_actions) - (SELECT count(*) FROM (SELECT DISTINCT * FROM feed_actions)) AS duplicate_rows,
       CAST((SELECT count(*) FROM feed_actions) - (SELECT count(*) FROM (SELECT DISTINCT * FROM feed_actions)) AS DOUBLE) / (SELECT count(*) FROM feed_actions) AS duplicate_share
FROM feed_actions
UNION ALL
SELECT 'feed_actions' AS table_name, 'action' AS column_name, 'string' AS column_type,
       count("action") AS non_null_count, count(DISTINCT "action") AS distinct_count,
       count(*) - count("action") AS null_count, CAST(count(*) - count("action") AS DOUBLE) / count(*) AS null_share,
       CAST(min("action") AS VARCHAR) AS min, CAST(max("action") AS VARCHAR) AS max, CAST(NULL AS DOUBLE) AS mean,
       (SELECT count(*) FROM feed_actions) - (SELECT count(*) FROM (SELECT DISTINCT * FROM feed_actions)) AS duplicate_rows,
       CAST((SELECT count(*) FROM feed_actions) - (SELECT count(*) FROM (SELECT DISTINCT * FROM feed_actions)) AS DOUBLE) / (SELECT count(*) FROM feed_actions) AS duplicate_share
FROM feed_actions
UNION ALL
SELECT 'feed_actions' AS table_name, 'time' AS column_name, 'timestamp_ntz' AS column_type,
       count("time") AS non_null_count, count(DISTINCT "time") AS distinct_count,
       count(*) - count("time") AS null_count, CAST(count(*) - count("time") AS DOUBLE) / count(*) AS null_share,
       CAST(min("time") AS VARCHAR) AS min, CAST(max("time") AS VARCHAR) AS max, CAST(NULL AS DOUBLE) AS mean,
       (SELECT count(*) FROM feed_actions) - (SELECT count(*) FROM (SELECT DISTINCT * FROM feed_actions)) AS duplicate_rows,
       CAST((SELECT count(*) FROM feed_actions) - (SELECT count(*) FROM (SELECT DISTINCT * FROM feed_actions)) AS DOUBLE) / (SELECT count(*) FROM feed_actions) AS duplicate_share
FROM feed_actions
UNION ALL
SELECT 'feed_actions' AS table_name, 'gender' AS column_name, 'int' AS column_type,
       count("gender") AS non_null_count, count(DISTINCT "gender") AS distinct_count,
       count(*) - count("gender") AS null_count, CAST(count(*) - count("gender") AS DOUBLE) / count(*) AS null_share,
       CAST(min("gender") AS VARCHAR) AS min, CAST(max("gender") AS VARCHAR) AS max, avg("gender") AS mean,
       (SELECT count(*) FROM feed_actions) - (SELECT count(*) FROM (SELECT DISTINCT * FROM feed_actions)) AS duplicate_rows,
       CAST((SELECT count(*) FROM feed_actions) - (SELECT count(*) FROM (SELECT DISTINCT * FROM feed_actions)) AS DOUBLE) / (SELECT count(*) FROM feed_actions) AS duplicate_share
FROM feed_actions
UNION ALL
SELECT 'feed_actions' AS table_name, 'age' AS column_name, 'int' AS column_type,
       count("age") AS non_null_count, count(DISTINCT "age") AS distinct_count,
       count(*) - count("age") AS null_count, CAST(count(*) - count("age") AS DOUBLE) / count(*) AS null_share,
       CAST(min("age") AS VARCHAR) AS min, CAST(max("age") AS VARCHAR) AS max, avg("age") AS mean,
       (SELECT count(*) FROM feed_actions) - (SELECT count(*) FROM (SELECT DISTINCT * FROM feed_actions)) AS duplicate_rows,
       CAST((SELECT count(*) FROM feed_actions) - (SELECT count(*) FROM (SELECT DISTINCT * FROM feed_actions)) AS DOUBLE) / (SELECT count(*) FROM feed_actions) AS duplicate_share
FROM feed_actions
UNION ALL
SELECT 'feed_actions' AS table_name, 'os' AS column_name, 'string' AS column_type,
       count("os") AS non_null_count, count(DISTINCT "os") AS distinct_count,
       count(*) - count("os") AS null_count, CAST(count(*) - count("os") AS DOUBLE) / count(*) AS null_share,
       CAST(min("os") AS VARCHAR) AS min, CAST(max("os") AS VARCHAR) AS max, CAST(NULL AS DOUBLE) AS mean,
       (SELECT count(*) FROM feed_actions) - (SELECT count(*) FROM (SELECT DISTINCT * FROM feed_actions)) AS duplicate_rows,
       CAST((SELECT count(*) FROM feed_actions) - (SELECT count(*) FROM (SELECT DISTINCT * FROM feed_actions)) AS DOUBLE) / (SELECT count(*) FROM feed_actions) AS duplicate_share
FROM feed_actions
UNION ALL
SELECT 'feed_actions' AS table_name, 'source' AS column_name, 'string' AS column_type,
       count("source") AS non_null_count, count(DISTINCT "source") AS distinct_count,
       count(*) - count("source") AS null_count, CAST(count(*) - count("source") AS DOUBLE) / count(*) AS null_share,
       CAST(min("source") AS VARCHAR) AS min, CAST(max("source") AS VARCHAR) AS max, CAST(NULL AS DOUBLE) AS mean,
       (SELECT count(*) FROM feed_actions) - (SELECT count(*) FROM (SELECT DISTINCT * FROM feed_actions)) AS duplicate_rows,
       CAST((SELECT count(*) FROM feed_actions) - (SELECT count(*) FROM (SELECT DISTINCT * FROM feed_actions)) AS DOUBLE) / (SELECT count(*) FROM feed_actions) AS duplicate_share
FROM feed_actions
UNION ALL
SELECT 'feed_actions' AS table_name, 'exp_group' AS column_name, 'int' AS column_type,
       count("exp_group") AS non_null_count, count(DISTINCT "exp_group") AS distinct_count,
       count(*) - count("exp_group") AS null_count, CAST(count(*) - count("exp_group") AS DOUBLE) / count(*) AS null_share,
       CAST(min("exp_group") AS VARCHAR) AS min, CAST(max("exp_group") AS VARCHAR) AS max, avg("exp_group") AS mean,
       (SELECT count(*) FROM feed_actions) - (SELECT count(*) FROM (SELECT DISTINCT * FROM feed_actions)) AS duplicate_rows,
       CAST((SELECT count(*) FROM feed_actions) - (SELECT count(*) FROM (SELECT DISTINCT * FROM feed_actions)) AS DOUBLE) / (SELECT count(*) FROM feed_actions) AS duplicate_share
FROM feed_actions
UNION ALL
SELECT 'feed_actions' AS table_name, 'received_at' AS column_name, 'timestamp_ntz' AS column_type,
       count("received_at") AS non_null_count, count(DISTINCT "received_at") AS distinct_count,
       count(*) - count("received_at") AS null_count, CAST(count(*) - count("received_at") AS DOUBLE) / count(*) AS null_share,
       CAST(min("received_at") AS VARCHAR) AS min, CAST(max("received_at") AS VARCHAR) AS max, CAST(NULL AS DOUBLE) AS mean,
       (SELECT count(*) FROM feed_actions) - (SELECT count(*) FROM (SELECT DISTINCT * FROM feed_actions)) AS duplicate_rows,
       CAST((SELECT count(*) FROM feed_actions) - (SELECT count(*) FROM (SELECT DISTINCT * FROM feed_actions)) AS DOUBLE) / (SELECT count(*) FROM feed_actions) AS duplicate_share
FROM feed_actions
UNION ALL
SELECT 'message_actions' AS table_name, 'user_id' AS column_name, 'bigint' AS column_type,
       count("user_id") AS non_null_count, count(DISTINCT "user_id") AS distinct_count,
       count(*) - count("user_id") AS null_count, CAST(count(*) - count("user_id") AS DOUBLE) / count(*) AS null_share,
       CAST(min("user_id") AS VARCHAR) AS min, CAST(max("user_id") AS VARCHAR) AS max, avg("user_id") AS mean,
       (SELECT count(*) FROM message_actions) - (SELECT count(*) FROM (SELECT DISTINCT * FROM message_actions)) AS duplicate_rows,
       CAST((SELECT count(*) FROM message_actions) - (SELECT count(*) FROM (SELECT DISTINCT * FROM message_actions)) AS DOUBLE) / (SELECT count(*) FROM message_actions) AS duplicate_share
FROM message_actions
UNION ALL
SELECT 'message_actions' AS table_name, 'receiver_id' AS column_name, 'bigint' AS column_type,
       count("receiver_id") AS non_null_count, count(DISTINCT "receiver_id") AS distinct_count,
       count(*) - count("receiver_id") AS null_count, CAST(count(*) - count("receiver_id") AS DOUBLE) / count(*) AS null_share,
       CAST(min("receiver_id") AS VARCHAR) AS min, CAST(max("receiver_id") AS VARCHAR) AS max, avg("receiver_id") AS mean,
       (SELECT count(*) FROM message_actions) - (SELECT count(*) FROM (SELECT DISTINCT * FROM message_actions)) AS duplicate_rows,
       CAST((SELECT count(*) FROM message_actions) - (SELECT count(*) FROM (SELECT DISTINCT * FROM message_actions)) AS DOUBLE) / (SELECT count(*) FROM message_actions) AS duplicate_share
FROM message_actions
UNION ALL
SELECT 'message_actions' AS table_name, 'time' AS column_name, 'timestamp_ntz' AS column_type,
       count("time") AS non_null_count, count(DISTINCT "time") AS distinct_count,
       count(*) - count("time") AS null_count, CAST(count(*) - count("time") AS DOUBLE) / count(*) AS null_share,
       CAST(min("time") AS VARCHAR) AS min, CAST(max("time") AS VARCHAR) AS max, CAST(NULL AS DOUBLE) AS mean,
       (SELECT count(*) FROM message_actions) - (SELECT count(*) FROM (SELECT DISTINCT * FROM message_actions)) AS duplicate_rows,
       CAST((SELECT count(*) FROM message_actions) - (SELECT count(*) FROM (SELECT DISTINCT * FROM message_actions)) AS DOUBLE) / (SELECT count(*) FROM message_actions) AS duplicate_share
FROM message_actions
UNION ALL
SELECT 'message_actions' AS table_name, 'gender' AS column_name, 'int' AS column_type,
       count("gender") AS non_null_count, count(DISTINCT "gender") AS distinct_count,
       count(*) - count("gender") AS null_count, CAST(count(*) - count("gender") AS DOUBLE) / count(*) AS null_share,
       CAST(min("gender") AS VARCHAR) AS min, CAST(max("gender") AS VARCHAR) AS max, avg("gender") AS mean,
       (SELECT count(*) FROM message_actions) - (SELECT count(*) FROM (SELECT DISTINCT * FROM message_actions)) AS duplicate_rows,
       CAST((SELECT count(*) FROM message_actions) - (SELECT count(*) FROM (SELECT DISTINCT * FROM message_actions)) AS DOUBLE) / (SELECT count(*) FROM message_actions) AS duplicate_share
FROM message_actions
UNION ALL
SELECT 'message_actions' AS table_name, 'age' AS column_name, 'int' AS column_type,
       count("age") AS non_null_count, count(DISTINCT "age") AS distinct_count,
       count(*) - count("age") AS null_count, CAST(count(*) - count("age") AS DOUBLE) / count(*) AS null_share,
       CAST(min("age") AS VARCHAR) AS min, CAST(max("age") AS VARCHAR) AS max, avg("age") AS mean,
       (SELECT count(*) FROM message_actions) - (SELECT count(*) FROM (SELECT DISTINCT * FROM message_actions)) AS duplicate_rows,
       CAST((SELECT count(*) FROM message_actions) - (SELECT count(*) FROM (SELECT DISTINCT * FROM message_actions)) AS DOUBLE) / (SELECT count(*) FROM message_actions) AS duplicate_share
FROM message_actions
UNION ALL
SELECT 'message_actions' AS table_name, 'os' AS column_name, 'string' AS column_type,
       count("os") AS non_null_count, count(DISTINCT "os") AS distinct_count,
       count(*) - count("os") AS null_count, CAST(count(*) - count("os") AS DOUBLE) / count(*) AS null_share,
       CAST(min("os") AS VARCHAR) AS min, CAST(max("os") AS VARCHAR) AS max, CAST(NULL AS DOUBLE) AS mean,
       (SELECT count(*) FROM message_actions) - (SELECT count(*) FROM (SELECT DISTINCT * FROM message_actions)) AS duplicate_rows,
       CAST((SELECT count(*) FROM message_actions) - (SELECT count(*) FROM (SELECT DISTINCT * FROM message_actions)) AS DOUBLE) / (SELECT count(*) FROM message_actions) AS duplicate_share
FROM message_actions
UNION ALL
SELECT 'message_actions' AS table_name, 'source' AS column_name, 'string' AS column_type,
       count("source") AS non_null_count, count(DISTINCT "source") AS distinct_count,
       count(*) - count("source") AS null_count, CAST(count(*) - count("source") AS DOUBLE) / count(*) AS null_share,
       CAST(min("source") AS VARCHAR) AS min, CAST(max("source") AS VARCHAR) AS max, CAST(NULL AS DOUBLE) AS mean,
       (SELECT count(*) FROM message_actions) - (SELECT count(*) FROM (SELECT DISTINCT * FROM message_actions)) AS duplicate_rows,
       CAST((SELECT count(*) FROM message_actions) - (SELECT count(*) FROM (SELECT DISTINCT * FROM message_actions)) AS DOUBLE) / (SELECT count(*) FROM message_actions) AS duplicate_share
FROM message_actions
UNION ALL
SELECT 'message_actions' AS table_name, 'received_at' AS column_name, 'timestamp_ntz' AS column_type,
       count("received_at") AS non_null_count, count(DISTINCT "received_at") AS distinct_count,
       count(*) - count("received_at") AS null_count, CAST(count(*) - count("received_at") AS DOUBLE) / count(*) AS null_share,
       CAST(min("received_at") AS VARCHAR) AS min, CAST(max("received_at") AS VARCHAR) AS max, CAST(NULL AS DOUBLE) AS mean,
       (SELECT count(*) FROM message_actions) - (SELECT count(*) FROM (SELECT DISTINCT * FROM message_actions)) AS duplicate_rows,
       CAST((SELECT count(*) FROM message_actions) - (SELECT count(*) FROM (SELECT DISTINCT * FROM message_actions)) AS DOUBLE) / (SELECT count(*) FROM message_actions) AS duplicate_share
FROM message_actions
