"""Queries without a SQL statement, recomputed by brute force on the sf0.01 logs."""

from __future__ import annotations

import math
import struct
from collections import defaultdict
from statistics import NormalDist

import numpy as np
import pytest
import xxhash

from feedlab.plans import experiment_jobs as jobs


def welch(control, treatment):
    nc, nt = len(control), len(treatment)
    ec, et = np.var(control, ddof=1) / nc, np.var(treatment, ddof=1) / nt
    t = (np.mean(treatment) - np.mean(control)) / math.sqrt(ec + et)
    df = (ec + et) ** 2 / (ec**2 / (nc - 1) + et**2 / (nt - 1))
    return t, df


def student_two_sided(t, df, steps=4000):
    # Simpson's rule on the t density over [0, |t|].
    h = abs(t) / steps
    c = math.exp(math.lgamma((df + 1) / 2) - math.lgamma(df / 2)) / math.sqrt(df * math.pi)
    f = [c * (1 + (i * h) ** 2 / df) ** (-(df + 1) / 2) for i in range(steps + 1)]
    s = f[0] + f[-1] + 4 * sum(f[1:-1:2]) + 2 * sum(f[2:-1:2])
    return max(0.0, 1 - 2 * s * h / 3)


def classic_auto_edges(values):
    """Edges by the smaller of the Sturges and Freedman-Diaconis widths.

    This is the rule without the square-root cap that newer numpy releases
    add to their "auto" estimator.
    """
    n, lo, hi = len(values), float(np.min(values)), float(np.max(values))
    r = hi - lo
    if r == 0:
        return np.array([lo - 0.5, lo + 0.5])
    width = r / (math.log2(n) + 1)
    iqr = float(np.quantile(values, 0.75) - np.quantile(values, 0.25))
    if iqr > 0:
        width = min(width, 2 * iqr * n ** (-1 / 3))
    return np.linspace(lo, hi, max(1, math.ceil(r / width)) + 1)


@pytest.fixture(scope="module")
def units(spark, sf001):
    return jobs.experiment_user_ctr(spark, sf001, 2).collect()


def brute_buckets(units, buckets=50):
    acc = defaultdict(lambda: [0, 0])
    for u in units:
        b = xxhash.xxh64_intdigest(struct.pack("<q", u["user_id"]), seed=0) % buckets
        acc[(u["exp_group"], b)][0] += u["likes"]
        acc[(u["exp_group"], b)][1] += u["views"]
    return acc


def test_bucketed_ctr(spark, sf001, units):
    got = {(r["exp_group"], r["bucket"]): (r["likes"], r["views"], r["ctr"]) for r in jobs.bucketed_ctr(spark, sf001, 2).collect()}
    want = brute_buckets(units)
    assert set(got) == set(want)
    for k, (likes, views) in want.items():
        assert got[k][:2] == (likes, views)
        assert got[k][2] == (pytest.approx(likes / views) if views else None)


def test_bucket_tests(spark, sf001, units):
    reg = spark.read.parquet(f"{sf001}/experiments.parquet").where("exp_id = 2").first()
    by_group = defaultdict(list)
    for (g, _), (likes, views) in brute_buckets(units).items():
        if views:
            by_group[g].append(likes / views)
    control, treatment = by_group[reg["control_group"]], by_group[reg["treatment_group"]]
    t, df = welch(control, treatment)
    r = jobs.welch_ttest_buckets(spark, sf001, 2).first()
    assert (r["n_control"], r["n_treatment"]) == (len(control), len(treatment))
    assert r["t"] == pytest.approx(t) and r["df"] == pytest.approx(df)
    assert r["p_value"] == pytest.approx(student_two_sided(t, df), abs=1e-7)
    u = sum((x > c) + 0.5 * (x == c) for x in treatment for c in control)
    assert jobs.mann_whitney_buckets(spark, sf001, 2).first()["u"] == pytest.approx(u)


def test_aa_pvalues_follow_from_their_subsamples(spark, sf001):
    sub = jobs.aa_subsamples(spark, sf001, 1, replicates=40).collect()
    pv = {r["replicate"]: r for r in jobs.aa_pvalues(spark, sf001, 1, replicates=40).collect()}
    reg = spark.read.parquet(f"{sf001}/experiments.parquet").where("exp_id = 1").first()
    groups = defaultdict(lambda: defaultdict(list))
    for r in sub:
        groups[r["replicate"]][r["exp_group"]].append(r["ctr"])
    assert set(pv) == set(range(1, 41))
    for rep, g in groups.items():
        t, df = welch(g[reg["control_group"]], g[reg["treatment_group"]])
        assert pv[rep]["t"] == pytest.approx(t)
        assert pv[rep]["p_value"] == pytest.approx(student_two_sided(t, df), abs=1e-7)


def test_bootstrap_comparison_summarizes_the_replicates(spark, sf001):
    boot = jobs.poisson_bootstrap_ctr(spark, sf001, 2, replicates=300).collect()
    comp = {r["series"]: r for r in jobs.bootstrap_ctr_comparison(spark, sf001, 2, replicates=300).collect()}
    reg = spark.read.parquet(f"{sf001}/experiments.parquet").where("exp_id = 2").first()
    per = defaultdict(dict)
    for r in boot:
        per[r["replicate"]][r["exp_group"]] = r["ctr"]
    series = {
        "control": [v[reg["control_group"]] for v in per.values()],
        "treatment": [v[reg["treatment_group"]] for v in per.values()],
    }
    series["difference"] = [t - c for c, t in zip(series["control"], series["treatment"])]
    for name, vals in series.items():
        r = comp[name]
        assert r["mean"] == pytest.approx(np.mean(vals))
        assert r["lower"] == pytest.approx(np.quantile(vals, 0.025))
        assert r["upper"] == pytest.approx(np.quantile(vals, 0.975))
        assert (r["min"], r["max"]) == pytest.approx((min(vals), max(vals)))


def test_distribution_tables_on_real_values(spark, sf001, units):
    values = {g: [u["ctr"] for u in units if u["exp_group"] == g and u["ctr"] is not None] for g in {u["exp_group"] for u in units}}
    pooled = np.array([v for vs in values.values() for v in vs])
    edges = classic_auto_edges(pooled)
    hist = jobs.ctr_histogram(spark, sf001, 2).collect()
    for g, vs in values.items():
        counts, _ = np.histogram(vs, bins=edges)
        rows = sorted((r for r in hist if r["exp_group"] == g), key=lambda r: r["bin"])
        assert [r["count"] for r in rows] == list(counts)
    qq = jobs.ctr_qq_table(spark, sf001, 2).collect()
    for g, vs in values.items():
        rows = sorted((r for r in qq if r["exp_group"] == g), key=lambda r: r["rank"])
        n = len(vs)
        last = 0.5 ** (1 / n)
        m = [1 - last] + [(i - 0.3175) / (n + 0.365) for i in range(2, n)] + [last]
        assert [r["value"] for r in rows] == sorted(vs)
        assert [r["quantile"] for r in rows] == pytest.approx([NormalDist().inv_cdf(p) for p in m])
    dens = jobs.ctr_density(spark, sf001, 2).collect()
    for g, vs in values.items():
        rows = sorted((r for r in dens if r["exp_group"] == g), key=lambda r: r["point"])
        h = np.std(vs, ddof=1) * len(vs) ** -0.2
        x = rows[57]["x"]
        want = sum(math.exp(-(((x - v) / h) ** 2) / 2) for v in vs) / (len(vs) * h * math.sqrt(2 * math.pi))
        assert len(rows) == 200 and rows[57]["density"] == pytest.approx(want)
