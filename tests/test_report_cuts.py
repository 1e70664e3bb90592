"""Reports that cut or adjust an experiment agree with the plain reports on the rows concerned."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from feedlab.operators import experiments as exp
from feedlab.plans import experiment_jobs as jobs


def test_every_day_of_the_window_reports(spark, sf001):
    rows = jobs.experiment_report_per_day(spark, sf001, 2).collect()
    assert len(rows) == 14 and len({(r["date"], r["method"]) for r in rows}) == 14
    feed = spark.read.parquet(f"{sf001}/feed_actions.parquet").toPandas()
    for r in rows:
        day = feed[feed["time"].dt.date == r["date"]]
        for group, n, mean in ((1, "n_a", "mean_a"), (2, "n_b", "mean_b")):
            per_user = day[day["exp_group"] == group].groupby("user_id")["action"]
            likes, views = per_user.apply(lambda a: (a == "like").sum()), per_user.apply(lambda a: (a == "view").sum())
            ctr = (likes / views)[views > 0]
            assert (r[n], r[mean]) == (len(ctr), pytest.approx(ctr.mean()))


def test_a_segment_equals_the_report_on_its_rows_alone(spark, sf001, tmp_path):
    report = jobs.experiment_segment_report(spark, sf001).where("dimension = 'os' and dimension_value = 'iOS'").collect()
    feed = spark.read.parquet(f"{sf001}/feed_actions.parquet").where("os = 'iOS'")
    feed.write.parquet(str(tmp_path / "feed_actions.parquet"))
    spark.read.parquet(f"{sf001}/experiments.parquet").write.parquet(str(tmp_path / "experiments.parquet"))
    assert len(report) == 5
    for r in report:
        one = jobs.welch_ttest_ctr(spark, str(tmp_path), r["exp_id"]).first()
        assert (r["n_control"], r["n_treatment"]) == (one["n_control"], one["n_treatment"])
        assert (r["t"], r["p_value"]) == (pytest.approx(one["t"]), pytest.approx(one["p_value"]))


def test_the_prior_takes_out_what_it_explains(spark):
    rng = np.random.default_rng(3)
    prior = rng.random(200)
    value = 0.5 * prior + 0.01 * rng.random(200)
    rows = [(1, float(v), float(p) if i % 4 else None) for i, (v, p) in enumerate(zip(value, prior))]
    units = spark.createDataFrame(rows, "exp_id long, ctr double, prior_ctr double")
    known = np.arange(200) % 4 > 0
    theta = np.cov(prior[known], value[known])[0, 1] / prior[known].var(ddof=1)
    expected = np.where(known, value - theta * (prior - prior[known].mean()), value)
    out = exp.prior_adjusted(units).collect()
    assert sorted(r["adjusted"] for r in out) == pytest.approx(sorted(expected))
    constant = units.withColumn("prior_ctr", F.lit(0.1))
    assert {(r["theta"], r["adjusted"] == r["ctr"]) for r in exp.prior_adjusted(constant).collect()} == {(0.0, True)}


def test_split_check_counts_its_p_values(spark, sf001):
    """Subsamples of a few users carry little of the groups' own difference, so about 5% reject."""
    options = {"replicates": 4000, "size": 8, "exp_id": 4}
    p = np.sort([r["p_value"] for r in jobs.aa_pvalues(spark, sf001, **options).collect() if r["p_value"] is not None])
    check = jobs.aa_split_check(spark, sf001, **options).first()
    assert check["size"] == 8 and check["rejected"] == (p < 0.05).sum()
    assert check["fpr"] == pytest.approx(check["rejected"] / 4000)
    steps = np.arange(len(p) + 1) / len(p)
    assert check["ks_uniform"] == pytest.approx(max((steps[1:] - p).max(), (p - steps[:-1]).max()))
    qq = jobs.aa_pvalue_qq(spark, sf001, **options).orderBy("rank").collect()
    assert [r["value"] for r in qq] == pytest.approx(list(p))


def test_histograms_hold_every_value(spark, sf001):
    boot = jobs.bootstrap_ctr_histogram(spark, sf001, replicates=300).groupBy("exp_group").agg(F.sum("count").alias("n"))
    assert {r["n"] for r in boot.collect()} == {300}
    shares = jobs.experiment_metric_histograms(spark, sf001).groupBy("metric", "exp_group").agg(F.sum("probability").alias("p"))
    assert [r["p"] for r in shares.collect()] == pytest.approx([1.0] * 6)
