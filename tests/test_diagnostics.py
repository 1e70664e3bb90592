"""Profiles, histograms, densities and QQ tables against brute force."""

from __future__ import annotations

import math
from statistics import NormalDist

import numpy as np
import pytest

from feedlab.operators import diagnostics as diag


def values_frame(spark, groups):
    rows = [(g, None if v is None else float(v)) for g, vals in groups.items() for v in vals]
    return spark.createDataFrame(rows, "exp_group INT, ctr DOUBLE")


def test_histogram_matches_classic_auto_bins(spark):
    rng = np.random.default_rng(4)
    a, b = np.round(rng.beta(2, 5, 300), 3), np.round(rng.beta(2, 4, 250), 3)
    out = diag.histogram(values_frame(spark, {1: list(a) + [None], 2: list(b)}), "ctr").collect()
    from test_bruteforce import classic_auto_edges

    edges = classic_auto_edges(np.concatenate([a, b]))
    for g, vals in ((1, a), (2, b)):
        rows = sorted((r for r in out if r["exp_group"] == g), key=lambda r: r["bin"])
        counts, _ = np.histogram(vals, bins=edges)
        assert [r["count"] for r in rows] == list(counts)
        assert [r["lower"] for r in rows] == pytest.approx(list(edges[:-1]))
        assert sum(r["probability"] for r in rows) == pytest.approx(1.0)


def test_histogram_constant_column(spark):
    out = diag.histogram(values_frame(spark, {1: [0.5, 0.5], 2: [0.5]}), "ctr").collect()
    assert {(r["exp_group"], r["lower"], r["upper"], r["count"]) for r in out} == {(1, 0.0, 1.0, 2), (2, 0.0, 1.0, 1)}


def test_density_matches_brute_force(spark):
    vals = [0.1, 0.2, 0.2, 0.5, 0.9]
    out = sorted(diag.density(values_frame(spark, {1: vals, 2: [0.3]}), "ctr", points=11).collect(), key=lambda r: r["point"])
    assert {r["exp_group"] for r in out} == {1}
    n, sd = len(vals), float(np.std(vals, ddof=1))
    h = sd * n ** (-0.2)
    for r in out:
        want = sum(math.exp(-(((r["x"] - v) / h) ** 2) / 2) for v in vals) / (n * h * math.sqrt(2 * math.pi))
        assert r["density"] == pytest.approx(want)
    assert out[0]["x"] == pytest.approx(0.1) and out[-1]["x"] == pytest.approx(0.9)


def test_qq_table_positions_and_fit(spark):
    vals = [0.3, 0.1, 0.2, 0.2, 0.8, 0.5]
    out = sorted(diag.qq_table(values_frame(spark, {1: vals}), "ctr").collect(), key=lambda r: r["rank"])
    n = len(vals)
    last = 0.5 ** (1 / n)
    m = [1 - last] + [(i - 0.3175) / (n + 0.365) for i in range(2, n)] + [last]
    q = [NormalDist().inv_cdf(p) for p in m]
    assert [r["value"] for r in out] == sorted(vals)
    assert [r["quantile"] for r in out] == pytest.approx(q)
    slope, intercept = np.polyfit(q, sorted(vals), 1)
    assert out[0]["slope"] == pytest.approx(slope)
    assert out[0]["intercept"] == pytest.approx(intercept)
    assert out[0]["r"] == pytest.approx(np.corrcoef(q, sorted(vals))[0, 1])


def test_profile_counts_nulls_and_repeats(spark):
    rows = [(1, "a", 0.5), (1, "a", 0.5), (2, None, None), (None, "b", 0.0)]
    df = spark.createDataFrame(rows, "k INT, s STRING, x DOUBLE")
    out = {r["column_name"]: r for r in diag.profile(df).collect()}
    assert out["k"]["column_type"] == "int" and out["k"]["null_count"] == 1
    assert out["k"]["mean"] == pytest.approx(4 / 3)
    assert out["s"]["distinct_count"] == 2 and out["s"]["min"] == "a" and out["s"]["max"] == "b"
    assert out["x"]["mean"] is None
    assert all(r["duplicate_rows"] == 1 and r["duplicate_share"] == 0.25 for r in out.values())


def test_qq_table_uniform_positions(spark):
    out = sorted(diag.qq_table(values_frame(spark, {1: [0.4, 0.1, 0.7]}), "ctr", dist="uniform").collect(), key=lambda r: r["rank"])
    last = 0.5 ** (1 / 3)
    assert [r["quantile"] for r in out] == pytest.approx([1 - last, (2 - 0.3175) / 3.365, last])


def test_density_with_cut_off_equals_the_full_sum(spark):
    """Two distant clusters: most points are out of reach of most values, and some of all."""
    rng = np.random.default_rng(8)
    vals = np.concatenate([rng.normal(0, 0.01, 3000), rng.normal(30, 0.01, 3)])
    rows = diag.density(values_frame(spark, {1: vals}), "ctr").collect()
    h = vals.std(ddof=1) * len(vals) ** -0.2
    full = {r["point"]: np.exp(-0.5 * ((r["x"] - vals) / h) ** 2).sum() / (len(vals) * h * math.sqrt(2 * math.pi)) for r in rows}
    assert sorted(full) == list(range(1, 201)) and 0 in [r["density"] for r in rows]
    assert max(abs(r["density"] - full[r["point"]]) for r in rows) < 1e-12 * max(full.values())
