WITH own AS (
    SELECT exp_group, user_id, action, date_diff('day', CAST(time AS DATE), DATE '2025-05-05') AS back
    FROM feed_actions
    WHERE exp_group IS NOT NULL AND time >= DATE '2025-04-07' AND time < DATE '2025-05-05'
), lengths AS (
    SELECT CAST(d AS INTEGER) AS days FROM range(1, 29) t(d)
), units AS (
    SELECT exp_group, days, user_id,
           count(*) FILTER (WHERE action = 'like') / count(*) FILTER (WHERE action = 'view') AS ctr
    FROM own JOIN lengths ON back <= days
    GROUP BY exp_group, days, user_id HAVING count(*) FILTER (WHERE action = 'view') > 0
), figures AS (
    SELECT g.exp_group, l.days, count(ctr) AS users, avg(ctr) AS mean, stddev_samp(ctr) AS sd
    FROM (SELECT DISTINCT exp_group FROM own) g CROSS JOIN lengths l
    LEFT JOIN units u ON u.exp_group = g.exp_group AND u.days = l.days
    GROUP BY g.exp_group, l.days
)
-- 1.959963984540054 and 0.8416212335729143 are the normal quantiles of 0.975 and 0.8.
SELECT *, (1.959963984540054 + 0.8416212335729143) * sd * sqrt(2.0 / users) AS detectable,
       (1.959963984540054 + 0.8416212335729143) * sd * sqrt(2.0 / users) / nullif(mean, 0) AS relative
FROM figures
