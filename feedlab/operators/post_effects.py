"""Which posts make an experiment's click-through rates differ."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlab.functions.columns import ratio

ROLES = ("control", "treatment")


def post_counts(rows: DataFrame, experiments: DataFrame) -> DataFrame:
    """Views and likes of both groups per experiment and post; ``rows`` comes from ``experiment_rows``."""
    groups = experiments.select("exp_id", *[f"{role}_group" for role in ROLES])
    counts = [
        F.count_if((F.col("action") == action) & (F.col("exp_group") == F.col(f"{role}_group"))).alias(f"{action}s_{role}")
        for action in ("view", "like")
        for role in ROLES
    ]
    per_group = rows.where("action in ('view', 'like')").join(groups, "exp_id")
    return per_group.groupBy("exp_id", "post_id").agg(*counts)


def post_effects(counts: DataFrame) -> DataFrame:
    """Each post's part in the difference of pooled CTR, split by cause; ``counts`` comes from :func:`post_counts`.

    ``exposure_effect`` is what the post adds because one group saw it more
    often, ``liking_effect`` because one group liked it more often when seen.
    They sum to ``contribution``, and contributions sum to the difference
    in pooled CTR.  A post that one group never saw differs by exposure alone.
    All three are null in an experiment where a group has no views.
    """
    totals = counts.groupBy("exp_id").agg(*[F.sum(f"views_{role}").alias(f"all_{role}") for role in ROLES])
    rows = counts.join(totals, "exp_id")
    part = {role: ratio(f"likes_{role}", f"all_{role}") for role in ROLES}
    shown = {role: ratio(f"views_{role}", f"all_{role}") for role in ROLES}
    liked = {role: ratio(f"likes_{role}", f"views_{role}") for role in ROLES}
    change = lambda of: of["treatment"] - of["control"]
    mean = lambda of: (of["treatment"] + of["control"]) / 2
    contribution = change(part)
    seen_by_both = (F.col("views_control") > 0) & (F.col("views_treatment") > 0)
    no_effect = F.when(contribution.isNotNull(), F.lit(0.0))
    return rows.select(
        *counts.columns,
        contribution.alias("contribution"),
        F.when(seen_by_both, change(shown) * mean(liked)).otherwise(contribution).alias("exposure_effect"),
        F.when(seen_by_both, change(liked) * mean(shown)).otherwise(no_effect).alias("liking_effect"),
    )
