"""Range-split ordered statistics agree with single-machine computations."""

from __future__ import annotations

import random

import numpy as np
import pytest

from feedlab.operators.ranking import exact_quantiles, exclusive_running_sums, ranked_values


@pytest.mark.parametrize("ranges", [None, 7, 2000])
def test_running_sums_match_brute_force(spark, ranges):
    rng = random.Random(1)
    rows = [(g, float(v), rng.randint(1, 9)) for g in (1, 2) for v in rng.sample(range(1000), 200)]
    df = spark.createDataFrame(rows, "g INT, v DOUBLE, c LONG")
    got = {(r["g"], r["v"]): r["c_below"] for r in exclusive_running_sums(df, ["g"], "v", ["c"], ranges=ranges).collect()}
    for g, v, _ in rows:
        assert got[(g, v)] == sum(c for gg, vv, c in rows if gg == g and vv < v)


def test_ranks_with_a_hot_value(spark):
    # A third of the values are identical, as a hot key would be.
    values = [0.0] * 300 + [float(i) for i in range(1, 601)]
    df = spark.createDataFrame([(v,) for v in values], "v DOUBLE")
    got = sorted((r["rank"], r["v"]) for r in ranked_values(df, [], "v", chunk=64).collect())
    assert [r for r, _ in got] == list(range(1, len(values) + 1))
    assert [v for _, v in got] == sorted(values)


@pytest.mark.parametrize("n", [1, 2, 5, 101])
def test_exact_quantiles_match_numpy(spark, n):
    rng = np.random.default_rng(n)
    vals = np.round(rng.normal(size=n), 2)
    df = spark.createDataFrame([(float(v),) for v in vals], "v DOUBLE")
    r = exact_quantiles(df, [], "v", [0.25, 0.5, 0.75], ["a", "b", "c"]).first()
    for name, q in zip("abc", (0.25, 0.5, 0.75)):
        assert r[name] == pytest.approx(float(np.quantile(vals, q)))
