SELECT 'feed' AS log, date, CAST(sum(c) AS BIGINT) AS rows, CAST(sum(c - 1) AS BIGINT) AS repeated_rows,
       CAST(sum(CASE WHEN gender IS NULL OR age IS NULL OR os IS NULL OR source IS NULL THEN c ELSE 0 END) AS BIGINT) AS missing_attributes,
       CAST(sum(CASE WHEN action IS NULL OR action NOT IN ('view', 'like') THEN c ELSE 0 END) AS BIGINT) AS malformed,
       CAST(sum(CASE WHEN received_at > "time" + INTERVAL 1 HOUR THEN c ELSE 0 END) AS BIGINT) AS late_rows,
       CAST(sum(CASE WHEN received_at < "time" THEN c ELSE 0 END) AS BIGINT) AS early_rows
FROM (SELECT CAST("time" AS DATE) AS date, *, count(*) AS c FROM feed_actions GROUP BY ALL) g
GROUP BY date
UNION ALL

SELECT 'messages' AS log, date, CAST(sum(c) AS BIGINT) AS rows, CAST(sum(c - 1) AS BIGINT) AS repeated_rows,
       CAST(sum(CASE WHEN gender IS NULL OR age IS NULL OR os IS NULL OR source IS NULL THEN c ELSE 0 END) AS BIGINT) AS missing_attributes,
       CAST(sum(CASE WHEN receiver_id IS NULL THEN c ELSE 0 END) AS BIGINT) AS malformed,
       CAST(sum(CASE WHEN received_at > "time" + INTERVAL 1 HOUR THEN c ELSE 0 END) AS BIGINT) AS late_rows,
       CAST(sum(CASE WHEN received_at < "time" THEN c ELSE 0 END) AS BIGINT) AS early_rows
FROM (SELECT CAST("time" AS DATE) AS date, *, count(*) AS c FROM message_actions GROUP BY ALL) g
GROUP BY date
