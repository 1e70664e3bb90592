"""Report rows equal the single-method queries they gather."""

from __future__ import annotations

import pytest

from feedlab.plans import experiment_jobs as jobs


def test_ab_report_rows_equal_their_queries(spark, sf001):
    rows = {r["method"]: r for r in jobs.ab_test_report(spark, sf001, 2).collect()}
    singles = {
        "ttest_ctr": (jobs.welch_ttest_ctr, "t"),
        "mannwhitney_ctr": (jobs.mann_whitney_ctr, "u"),
        "ttest_smoothed_ctr": (jobs.smoothed_ctr_ttest, "t"),
        "ttest_buckets": (jobs.welch_ttest_buckets, "t"),
        "mannwhitney_buckets": (jobs.mann_whitney_buckets, "u"),
    }
    for method, (fn, stat) in singles.items():
        one = fn(spark, sf001, 2).first()
        r = rows[method]
        assert (r["n_a"], r["n_b"]) == (one["n_control"], one["n_treatment"])
        assert r["statistic"] == pytest.approx(one[stat])
        assert r["p_value"] == pytest.approx(one["p_value"])
        assert r["reject"] == one["reject"]


def test_experiment_report_matches_single_experiment(spark, sf001):
    report = {(r["exp_id"], r["method"]): r for r in jobs.experiment_report_all(spark, sf001).collect()}
    one = jobs.welch_ttest_ctr(spark, sf001, 4).first()
    assert report[(4, "ttest_ctr")]["statistic"] == pytest.approx(one["t"])
    assert report[(4, "ttest_ctr")]["n_a"] == one["n_control"]


def test_history_row_equals_next_morning_report(spark, sf001):
    from feedlab.plans import kpi_jobs

    day = "2025-04-14"
    hist = kpi_jobs.kpi_history(spark, sf001).where(f"date = DATE'{day}'").collect()
    week = kpi_jobs.weekly_kpi_report(spark, sf001, as_of="2025-04-15").where(f"date = DATE'{day}'").collect()
    assert len(hist) == len(week) == 1
    for k, v in week[0].asDict().items():
        assert hist[0][k] == (pytest.approx(v) if isinstance(v, float) else v), k
