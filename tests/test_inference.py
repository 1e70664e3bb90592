"""Two-sample tests against hand-worked values and brute force."""

from __future__ import annotations

import math
import random

import pytest

from feedlab.operators.inference import ks_uniform, mann_whitney, welch_ttest


def frame(spark, control, treatment, by=None):
    rows = [("control", float(v)) for v in control] + [("treatment", float(v)) for v in treatment]
    return spark.createDataFrame(rows, "role STRING, v DOUBLE")


def test_welch_hand_worked(spark):
    r = welch_ttest(frame(spark, [2, 4, 6, 8, 10], [1, 2, 3, 4, 5]), "v").first()
    assert r["t"] == pytest.approx(-1.897367, abs=1e-6)
    assert r["df"] == pytest.approx(5.882353, abs=1e-6)
    assert r["p_value"] == pytest.approx(0.107531, abs=1e-6)
    assert r["reject"] is False


def test_welch_rejects_far_groups(spark):
    r = welch_ttest(frame(spark, [11, 12, 13, 14, 15], [1, 2, 3, 4, 5]), "v").first()
    assert r["t"] == pytest.approx(-10.0)
    assert r["df"] == pytest.approx(8.0)
    assert r["reject"] is True


def test_welch_swap_negates_t(spark):
    a, b = [1.0, 3.0, 2.5, 7.0], [2.0, 9.0, 4.0, 4.5, 8.0]
    x = welch_ttest(frame(spark, a, b), "v").first()
    y = welch_ttest(frame(spark, b, a), "v").first()
    assert x["t"] == pytest.approx(-y["t"])
    assert x["p_value"] == pytest.approx(y["p_value"])


def test_welch_undefined_cases(spark):
    one = welch_ttest(frame(spark, [1.0], [2.0, 3.0]), "v").first()
    assert one["t"] is None and one["p_value"] is None and one["reject"] is False
    flat = welch_ttest(frame(spark, [1.0, 1.0], [2.0, 2.0]), "v").first()
    assert flat["t"] is None and flat["reject"] is False


def test_welch_by_groups(spark):
    rows = [(k, "control", float(v)) for k in range(3) for v in range(5)] + [
        (k, "treatment", float(v + k)) for k in range(3) for v in range(5)
    ]
    df = spark.createDataFrame(rows, "k INT, role STRING, v DOUBLE")
    out = {r["k"]: r for r in welch_ttest(df, "v", by=["k"]).collect()}
    assert out[0]["t"] is not None and out[0]["t"] == pytest.approx(0.0)
    assert out[2]["mean_b"] - out[2]["mean_a"] == pytest.approx(2.0)


def test_mann_whitney_hand_worked(spark):
    r = mann_whitney(frame(spark, [2, 4, 6, 8, 10], [1, 2, 3, 4, 5]), "v").first()
    assert r["u"] == pytest.approx(5.0)
    assert r["z"] == pytest.approx(1.471196, abs=1e-6)
    assert r["p_value"] == pytest.approx(0.141238, abs=1e-6)
    far = mann_whitney(frame(spark, [11, 12, 13, 14, 15], [1, 2, 3, 4, 5]), "v").first()
    assert far["u"] == 0.0 and far["reject"] is True


def brute_u(control, treatment):
    return sum((t > c) + 0.5 * (t == c) for t in treatment for c in control)


def test_mann_whitney_matches_brute_force_with_ties(spark):
    rng = random.Random(3)
    control = [rng.choice([0.0, 0.0, 0.5, 1.0, 0.25, rng.random()]) for _ in range(80)]
    treatment = [rng.choice([0.0, 0.5, 1.0, rng.random()]) for _ in range(70)]
    r = mann_whitney(frame(spark, control, treatment), "v").first()
    assert r["u"] == pytest.approx(brute_u(control, treatment))
    n1, n2 = len(treatment), len(control)
    assert r["n_b"] == n1 and r["n_a"] == n2
    from collections import Counter

    ties = sum(c**3 - c for c in Counter(control + treatment).values())
    n = n1 + n2
    sigma = math.sqrt(n1 * n2 / 12 * (n + 1 - ties / (n * (n - 1))))
    z = (abs(r["u"] - n1 * n2 / 2) - 0.5) / sigma
    assert r["z"] == pytest.approx(z)
    assert r["p_value"] == pytest.approx(min(1.0, math.erfc(z / math.sqrt(2))))


def test_mann_whitney_sum_of_u_is_product(spark):
    a, b = [1.0, 2.0, 2.0, 5.0], [2.0, 3.0, 7.0]
    x = mann_whitney(frame(spark, a, b), "v").first()
    y = mann_whitney(frame(spark, b, a), "v").first()
    assert x["u"] + y["u"] == pytest.approx(len(a) * len(b))


def test_mann_whitney_all_tied_gives_null(spark):
    r = mann_whitney(frame(spark, [1.0, 1.0], [1.0, 1.0, 1.0]), "v").first()
    assert r["z"] is None and r["p_value"] is None and r["reject"] is False


def test_ks_uniform_against_brute_force(spark):
    rng = random.Random(5)
    ps = [round(rng.random(), 2) for _ in range(300)]
    df = spark.createDataFrame([(p,) for p in ps], "p_value DOUBLE")
    got = ks_uniform(df).first()["ks_uniform"]
    s = sorted(ps)
    n = len(s)
    want = max(max((i + 1) / n - p, p - i / n) for i, p in enumerate(s))
    assert got == pytest.approx(want)
