"""Experiments whose window holds no rows still report, with empty statistics."""

from __future__ import annotations

import datetime as dt

from feedlab.plans import experiment_jobs as jobs
from feedlab.sources.schemas import EXPERIMENT_SCHEMA


def test_experiment_without_rows_reports_zero_units(spark, sf001, tmp_path):
    data = tmp_path / "data"
    for name in ("feed_actions", "message_actions"):
        spark.read.parquet(f"{sf001}/{name}.parquet").write.parquet(str(data / f"{name}.parquet"))
    registry = spark.read.parquet(f"{sf001}/experiments.parquet").collect()
    # A made-up experiment planned after the logs end.
    later = (99, "planned_later", dt.date(2026, 1, 5), dt.date(2026, 1, 11), 0, 1, "ab", None)
    rows = [tuple(r) for r in registry] + [later]
    spark.createDataFrame(rows, EXPERIMENT_SCHEMA).write.parquet(str(data / "experiments.parquet"))
    report = {(r["exp_id"], r["method"]): r for r in jobs.experiment_report_all(spark, str(data)).collect()}
    assert len(report) == 2 * len(rows)
    for method in ("ttest_ctr", "mannwhitney_ctr"):
        r = report[(99, method)]
        assert (r["n_a"], r["n_b"], r["statistic"], r["p_value"], r["reject"]) == (0, 0, None, None, False)
    assert jobs.experiment_user_ctr(spark, str(data), 99).count() == 0
    assert jobs.welch_ttest_ctr(spark, str(data), 99).first()["n_control"] == 0
