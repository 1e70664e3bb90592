"""Resampling jobs on real logs stay within their statistical error bounds."""

from __future__ import annotations

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from compare import data_root
from feedlab.plans import experiment_jobs as jobs


@pytest.fixture(scope="module")
def sf01() -> str:
    return str(data_root() / "sf0.1")


def group_stats(spark, sf01, exp_id):
    units = jobs.experiment_user_ctr(spark, sf01, exp_id).collect()
    out = {}
    for g in {u["exp_group"] for u in units}:
        rows = [u for u in units if u["exp_group"] == g]
        likes, views = sum(u["likes"] for u in rows), sum(u["views"] for u in rows)
        p = likes / views
        se = math.sqrt(sum((u["likes"] - p * u["views"]) ** 2 for u in rows)) / views
        out[g] = (len(rows), p, se)
    return out


def test_poisson_bootstrap_bounds(spark, sf01):
    stats = group_stats(spark, sf01, 2)
    boot = jobs.poisson_bootstrap_ctr(spark, sf01, 2)
    summary = boot.groupBy("exp_group").agg(F.avg("ctr").alias("m"), F.stddev_samp("ctr").alias("s"), F.count("*").alias("r"))
    for r in summary.collect():
        n, p, se = stats[r["exp_group"]]
        assert r["r"] == 2000 and n >= 100
        assert abs(r["m"] - p) <= 0.15 * se
        assert abs(r["s"] - se) <= 0.10 * se


def test_bootstrap_comparison_bounds(spark, sf01):
    stats = group_stats(spark, sf01, 2)
    rows = {r["series"]: r for r in jobs.bootstrap_ctr_comparison(spark, sf01, 2).collect()}
    reg = spark.read.parquet(f"{sf01}/experiments.parquet").where("exp_id = 2").first()
    (nc, pc, sec), (nt, pt, set_) = stats[reg["control_group"]], stats[reg["treatment_group"]]
    for name, p, se in (("control", pc, sec), ("treatment", pt, set_), ("difference", pt - pc, math.hypot(sec, set_))):
        r = rows[name]
        assert r["min"] <= r["lower"] <= r["upper"] <= r["max"] and r["min"] <= r["mean"] <= r["max"]
        assert abs(r["lower"] - (p - 1.96 * se)) <= 0.3 * se
        assert abs(r["upper"] - (p + 1.96 * se)) <= 0.3 * se
    assert rows["control"]["overlap"] == (
        max(rows["control"]["lower"], rows["treatment"]["lower"]) <= min(rows["control"]["upper"], rows["treatment"]["upper"])
    )


def test_bootstrap_mean_bounds_and_qq(spark, sf01):
    values = [u["ctr"] for u in jobs.experiment_user_ctr(spark, sf01, 1).collect() if u["exp_group"] == 2 and u["ctr"] is not None]
    n = len(values)
    m = sum(values) / n
    s = math.sqrt(sum((v - m) ** 2 for v in values) / n)
    means = jobs.bootstrap_mean_ctr(spark, sf01, 1, 2)
    r = means.agg(F.avg("mean_ctr").alias("m"), F.stddev_samp("mean_ctr").alias("s"), F.count("*").alias("r")).first()
    assert r["r"] == 10000
    assert abs(r["m"] - m) <= 0.05 * s / math.sqrt(n)
    assert abs(r["s"] - s / math.sqrt(n)) <= 0.05 * s / math.sqrt(n)
    qq = jobs.bootstrap_mean_qq(spark, sf01, 1, 2).select("rank", "slope", "r").collect()
    assert sorted(q["rank"] for q in qq) == list(range(1, 10001))
    assert qq[0]["r"] >= 0.99
    assert abs(qq[0]["slope"] - s / math.sqrt(n)) <= 0.05 * s / math.sqrt(n)


def test_aa_subsamples_inclusion_and_histogram(spark, sf01):
    sub = jobs.aa_subsamples(spark, sf01, 1, replicates=2000)
    sizes = Counter()
    units = [u for u in jobs.experiment_user_ctr(spark, sf01, 1).collect() if u["ctr"] is not None]
    for u in units:
        sizes[u["exp_group"]] += 1
    per = sub.groupBy("replicate", "exp_group").count().select("count").distinct().collect()
    assert len(per) == 1
    s = per[0]["count"]
    assert s == min(500, min(sizes.values()) // 2)
    share = Counter((r["exp_group"], r["user_id"]) for r in sub.select("exp_group", "user_id").collect())
    for u in units:
        assert abs(share[(u["exp_group"], u["user_id"])] / 2000 - s / sizes[u["exp_group"]]) <= 0.04
    hist = jobs.aa_pvalue_histogram(spark, sf01, 1, replicates=2000).collect()
    assert len(hist) == 20 and sum(h["replicates"] for h in hist) == 2000


def test_ab_report_bootstrap_row(spark, sf01):
    rows = {r["method"]: r for r in jobs.ab_test_report(spark, sf01, 2).collect()}
    assert set(rows) == {"ttest_ctr", "mannwhitney_ctr", "ttest_smoothed_ctr", "ttest_buckets", "mannwhitney_buckets", "poisson_bootstrap"}
    pooled = {r["exp_group"]: r["pooled_ctr"] for r in jobs.pooled_ctr_by_group(spark, sf01, 2).collect()}
    diff = pooled[2] - pooled[1]
    assert abs(rows["poisson_bootstrap"]["statistic"] - diff) <= max(0.1 * abs(diff), 0.002)
    assert rows["poisson_bootstrap"]["p_value"] is None
