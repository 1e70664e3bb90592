"""Quantile effects against numpy: exact quantiles, and intervals from plainly redrawn groups."""

from __future__ import annotations

import numpy as np
import pytest

from feedlab.operators.quantile_effects import quantile_effects
from feedlab.plans import experiment_jobs as jobs


def effects(spark, groups, **options):
    rows = [(exp_id, role, v) for (exp_id, role), values in groups.items() for v in values]
    units = spark.createDataFrame(rows, "exp_id long, role string, ctr double")
    experiments = spark.createDataFrame([(i,) for i in range(1, 5)], "exp_id long")
    return {(r.exp_id, r.part): r for r in quantile_effects(units, experiments, **options).collect()}


def test_quantiles_and_intervals(spark):
    """Made-up groups: ties, a single user, one empty group, and an experiment without rows."""
    rng = np.random.default_rng(3)
    groups = {
        (1, "control"): np.round(rng.beta(2, 8, 400), 2).tolist() + [None] * 5,
        (1, "treatment"): np.round(rng.beta(2, 6, 311), 3).tolist(),
        (2, "control"): [0.5],
        (2, "treatment"): [0.1, 0.2, 0.2, 0.9],
        (3, "control"): [0.1, 0.3],
    }
    got = effects(spark, groups, seed=1)
    assert len(got) == 4 * 9
    for exp_id in (1, 2):
        a, b = (np.array([v for v in groups[exp_id, role] if v is not None]) for role in ("control", "treatment"))
        redrawn = [rng.choice(x, (20_000, len(x))) for x in (a, b)]
        for part in range(1, 10):
            r, q = got[exp_id, part], part / 10
            assert (r.n_control, r.n_treatment) == (len(a), len(b))
            assert (r.value_control, r.value_treatment) == pytest.approx((np.quantile(a, q), np.quantile(b, q)))
            assert r.difference == pytest.approx(np.quantile(b, q) - np.quantile(a, q))
            difference = np.quantile(redrawn[1], q, axis=1) - np.quantile(redrawn[0], q, axis=1)
            assert (difference < r.low - 1e-12).mean() <= 0.04 and (difference <= r.low + 1e-12).mean() >= 0.01
            assert (difference > r.up + 1e-12).mean() <= 0.04 and (difference >= r.up - 1e-12).mean() >= 0.01
    assert got[3, 5][2:] == (2, 0, pytest.approx(0.2), None, None, None, None)
    assert got[4, 5][2:] == (0, 0, None, None, None, None, None)


def test_same_seed_gives_same_rows(spark, sf0001):
    first, second = (sorted(jobs.experiment_quantile_effects(spark, sf0001, replicates=50).collect()) for _ in range(2))
    assert first == second and len(first) == 9 * 5
