-- Contribution of every post to an experiment's difference in pooled CTR, split into exposure and liking.
WITH counts AS (
    SELECT exp_id, post_id,
           count(*) FILTER (action = 'view' AND exp_group = control_group) AS views_control,
           count(*) FILTER (action = 'view' AND exp_group = treatment_group) AS views_treatment,
           count(*) FILTER (action = 'like' AND exp_group = control_group) AS likes_control,
           count(*) FILTER (action = 'like' AND exp_group = treatment_group) AS likes_treatment
    FROM feed_actions JOIN experiments
      ON CAST(time AS DATE) BETWEEN start_date AND end_date AND exp_group IN (control_group, treatment_group)
    WHERE action IN ('view', 'like')
    GROUP BY exp_id, post_id
), shares AS (
    SELECT *, nullif(sum(views_control) OVER e, 0) AS v0, nullif(sum(views_treatment) OVER e, 0) AS v1,
           likes_control / nullif(views_control, 0) AS c0, likes_treatment / nullif(views_treatment, 0) AS c1
    FROM counts WINDOW e AS (PARTITION BY exp_id)
), parts AS (
    SELECT *, likes_treatment / v1 - likes_control / v0 AS contribution FROM shares
)
SELECT exp_id, post_id, views_control, views_treatment, likes_control, likes_treatment, contribution,
       CASE WHEN c0 IS NULL OR c1 IS NULL THEN contribution
            ELSE (views_treatment / v1 - views_control / v0) * (c0 + c1) / 2 END AS exposure_effect,
       CASE WHEN c0 IS NULL OR c1 IS NULL THEN contribution * 0
            ELSE (c1 - c0) * (views_treatment / v1 + views_control / v0) / 2 END AS liking_effect
FROM parts
