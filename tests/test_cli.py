"""The command-line runner finds every job and passes parameters through."""

from __future__ import annotations

from feedlab.__main__ import _value, jobs, main


def test_lists_jobs(capsys):
    assert main(["--list"]) == 0
    out = capsys.readouterr().out
    assert "daily_dimension_rollup" in out and "stream_metric_buckets" in out
    assert len(jobs()) >= 70


def test_parameter_values():
    assert _value("3") == 3 and _value("0.5") == 0.5 and _value("2025-04-15") == "2025-04-15"
    assert _value("true") is True and _value("False") is False


def test_runs_a_job_to_a_file(spark, sf001, tmp_path):
    out = str(tmp_path / "kpis")
    assert main(["feed_kpis_daily", "--data", sf001, "--param", "from_date=2025-04-01", "--param", "to_date=2025-04-07", "--output", out]) == 0
    assert spark.read.parquet(out).count() == 7
