"""Every promised row is there when groups, windows or days hold nothing."""

from __future__ import annotations

from pyspark.sql import functions as F

from feedlab.operators.diagnostics import profile, qq_table
from feedlab.operators.experiments import group_summary
from feedlab.operators.resampling import bootstrap_compare
from feedlab.plans import activity_jobs, experiment_jobs


def test_constant_and_empty_groups(spark):
    units = spark.createDataFrame([(0, 0.0), (0, 0.0), (0, 0.0), (1, None)], "exp_group int, ctr double")
    assert {r.r for r in qq_table(units, "ctr").collect()} == {None}
    assert {(r.exp_group, r.n, r["mean"]) for r in group_summary(units).collect()} == {(0, 3, 0.0), (1, 0, None)}


def test_profile_of_an_empty_table_has_zero_counts(spark):
    rows = profile(spark.createDataFrame([], "a int, b string")).collect()
    assert {(r.non_null_count, r.null_count, r.distinct_count, r.duplicate_rows) for r in rows} == {(0, 0, 0, 0)}


def test_bootstrap_overlap(spark):
    boot = spark.range(1, 11).select(F.col("id").alias("replicate"), F.explode(F.array(F.lit(0), F.lit(1))).alias("exp_group"))
    apart = boot.withColumn("ctr", F.col("replicate") / 100 + F.col("exp_group"))
    rows = {r.series: r for r in bootstrap_compare(apart, 0, 1).collect()}
    assert set(rows) == {"control", "treatment", "difference"} and not any(r.overlap for r in rows.values())
    assert abs(rows["difference"]["mean"] - 1) < 1e-9
    assert all(r.overlap for r in bootstrap_compare(apart.withColumn("ctr", F.col("replicate") / 100), 0, 1).collect())


def test_sample_ratio(spark, sf001):
    rows = {r.exp_id: r for r in experiment_jobs.sample_ratio_check(spark, sf001).collect()}
    assert len(rows) == 5
    for r in rows.values():
        half = (r.n_control + r.n_treatment) / 2
        assert abs(r.chi2 - ((r.n_control - half) ** 2 + (r.n_treatment - half) ** 2) / half) < 1e-9
        assert r.reject == (r.chi2 > 3.841458820694124)


def test_reloading_a_day_without_log_rows_empties_it(spark, sf0001, tmp_path):
    target, day = str(tmp_path / "dims"), "2025-04-14"
    activity_jobs.load_days(spark, sf0001, target, day, day)
    assert not activity_jobs.read_rollup(spark, target).isEmpty()
    folder = tmp_path / "log"
    for name in ("feed_actions", "message_actions"):
        spark.read.parquet(f"{sf0001}/{name}.parquet").limit(0).write.parquet(f"{folder}/{name}.parquet")
    activity_jobs.load_days(spark, str(folder), target, day, day)
    assert activity_jobs.read_rollup(spark, target).isEmpty()
