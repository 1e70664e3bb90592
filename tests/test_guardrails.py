"""Habits per user and their t statistics against DuckDB."""

from __future__ import annotations

import pytest

from compare import duckdb_rows
from compare import data_root
from feedlab.plans import experiment_jobs as jobs

HABITS_SQL = """
WITH own AS (
    SELECT user_id, CAST(time AS DATE) AS date, action, NULL AS receiver_id FROM feed_actions
    UNION ALL SELECT user_id, CAST(time AS DATE), 'message', receiver_id FROM message_actions
), groups AS (
    SELECT user_id, first(exp_group ORDER BY time DESC, received_at DESC, exp_group DESC) AS exp_group
    FROM feed_actions WHERE exp_group IS NOT NULL GROUP BY user_id
), units AS (
    SELECT exp_id, user_id, exp_group = control_group AS control,
           count(DISTINCT date) AS active_days, count(*) FILTER (action = 'view') AS views,
           count(*) FILTER (action = 'like') AS likes, count(*) FILTER (action = 'message') AS messages,
           count(DISTINCT receiver_id) AS recipients,
           CAST(user_id IN (SELECT o.user_id FROM own o WHERE o.date > end_date AND o.date <= end_date + 7) AS BIGINT) AS returned
    FROM own JOIN groups USING (user_id) JOIN experiments e
      ON date BETWEEN start_date AND end_date AND exp_group IN (control_group, treatment_group)
    GROUP BY ALL
), long AS (UNPIVOT units ON active_days, views, likes, messages, recipients, returned INTO NAME metric VALUE v)
SELECT exp_id, metric, count(*) FILTER (control) AS n_a, count(*) FILTER (NOT control) AS n_b,
       avg(v) FILTER (control) AS a, avg(v) FILTER (NOT control) AS b,
       (b - a) / sqrt(nullif(var_samp(v) FILTER (control) / n_a + var_samp(v) FILTER (NOT control) / n_b, 0)) AS t
FROM long GROUP BY exp_id, metric
"""


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_guardrails_match_sql(spark, folder):
    data = data_root() / folder
    if not data.exists():
        pytest.skip("no such tables")
    expected = {row[:2]: row[2:] for row in duckdb_rows(HABITS_SQL, str(data))[1]}
    rows = jobs.experiment_guardrail_report(spark, str(data)).collect()
    assert expected and len(rows) == 6 * len({r.exp_id for r in rows})
    for r in rows:
        want = expected.get((r.exp_id, r.metric), (0, 0, None, None, None))
        assert (r.n_control, r.n_treatment, r.mean_control, r.mean_treatment, r.t) == pytest.approx(want), (r, want)
        assert r.reject == (r.p_value is not None and r.p_value < 0.05)
