"""The effects of posts add up to the difference in pooled CTR."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from feedlab.operators.post_effects import post_effects
from feedlab.plans import experiment_jobs as jobs


def test_contributions_sum_to_the_difference(spark, sf001):
    effects = jobs.experiment_post_effects(spark, sf001)
    split = F.abs(F.col("exposure_effect") + F.col("liking_effect") - F.col("contribution"))
    sums = effects.groupBy("exp_id").agg(
        F.sum("contribution").alias("total"), F.max(split).alias("error"),
        *[(F.sum(f"likes_{r}") / F.sum(f"views_{r}")).alias(r) for r in ("control", "treatment")],
    )
    rows = sums.collect()
    assert rows
    for r in rows:
        assert r.total == pytest.approx(r.treatment - r.control, abs=1e-12) and r.error < 1e-12


def test_unseen_posts_and_groups(spark):
    """Made-up counts: a post seen by one group, a like without a view, and an experiment with one group."""
    rows = [(1, 1, 8, 10, 2, 5), (1, 2, 2, 0, 1, 0), (1, 3, 0, 0, 0, 1), (2, 1, 4, 0, 1, 0)]
    names = "exp_id long, post_id long, views_control long, views_treatment long, likes_control long, likes_treatment long"
    got = {(r.exp_id, r.post_id): tuple(r)[6:] for r in post_effects(spark.createDataFrame(rows, names)).collect()}
    assert got[1, 1] == pytest.approx((0.3, 0.2 * 0.375, 0.25 * 0.9))
    assert got[1, 2] == pytest.approx((-0.1, -0.1, 0)) and got[1, 3] == pytest.approx((0.1, 0.1, 0))
    assert got[2, 1] == (None, None, None)
