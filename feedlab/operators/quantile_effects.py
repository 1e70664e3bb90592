"""Quantiles of two groups side by side, with intervals from redrawn groups.

Redrawing a group of n users gives, at each place of its sorted values, one of
the group's own values.  Which one follows from uniform order statistics, and
these can be drawn directly.  So a replicate costs a few numbers per quantile
whatever the size of the group, and only the values at those places are looked up.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlab.operators.ranking import exclusive_running_sums, value_counts

CELLS = 1 << 14
"""Parts of a group's places, within which places and values are matched."""

ROLES = ("control", "treatment")
_PLACES = "exp_id long, role string, n long, replicate int, part int, upper int, place long, weight double"


def quantile_effects(
    units: DataFrame, experiments: DataFrame, value: str = "ctr", parts: int = 10, replicates: int = 2000, seed: int = 0
) -> DataFrame:
    """Per experiment and inner quantile: both groups' values, their difference and its 95% interval.

    ``units`` has ``exp_id``, ``role`` and ``value``; null values are left out.
    Quantiles are linearly interpolated.  The interval holds the middle 95% of
    the differences between ``replicates`` pairs of redrawn groups.  An empty
    group has null values, and so have all columns that depend on it.
    """
    by = ["exp_id", "role"]
    counts = value_counts(units.select(*by, F.col(value).cast("double").alias("v")), by, "v")
    ranked = exclusive_running_sums(counts, by, "v", ["count"])
    sizes = counts.groupBy(*by).agg(F.sum("count").alias("n"))
    places = sizes.repartition(*by).mapInPandas(lambda frames: _places(frames, parts, replicates, seed), _PLACES)
    quantiles = (
        _look_up(ranked, sizes, places)
        .groupBy(*by, "replicate", "part")
        .agg(
            F.max(F.when(F.col("upper") == 0, F.col("v"))).alias("low"),
            F.max(F.when(F.col("upper") == 1, F.col("v"))).alias("high"),
            F.first("weight").alias("weight"),
        )
        .withColumn("v", F.col("low") + F.col("weight") * (F.col("high") - F.col("low")))
    )
    of = {role: F.max(F.when(F.col("role") == role, F.col("v"))) for role in ROLES}
    pairs = quantiles.groupBy("exp_id", "replicate", "part").agg(*[column.alias(role) for role, column in of.items()])
    pairs = pairs.withColumn("difference", F.col("treatment") - F.col("control"))
    found, redrawn = F.col("replicate") == 0, F.when(F.col("replicate") > 0, F.col("difference"))
    effects = pairs.groupBy("exp_id", "part").agg(
        *[F.max(F.when(found, F.col(c))).alias(c) for c in (*ROLES, "difference")],
        F.percentile(redrawn, F.lit(0.025)).alias("low"),
        F.percentile(redrawn, F.lit(0.975)).alias("up"),
    )
    n = [F.coalesce(F.max(F.when(F.col("role") == role, F.col("n"))), F.lit(0)).cast("long").alias(f"n_{role}") for role in ROLES]
    grid = experiments.select("exp_id").join(sizes, "exp_id", "left").groupBy("exp_id").agg(*n)
    grid = grid.withColumn("part", F.explode(F.sequence(F.lit(1), F.lit(parts - 1))))
    return grid.join(effects, ["exp_id", "part"], "left").select(
        "exp_id", "part", "n_control", "n_treatment",
        F.col("control").alias("value_control"), F.col("treatment").alias("value_treatment"), "difference", "low", "up",
    )


def _look_up(ranked: DataFrame, sizes: DataFrame, places: DataFrame) -> DataFrame:
    """The value at each place, counted from 0, of the group's ascending values."""
    by = ["exp_id", "role"]
    cell = lambda place: F.floor(place * CELLS / F.col("n")).cast("int")
    last = F.col("count_below") + F.col("count") - 1
    values = ranked.join(F.broadcast(sizes), by).select(  # one row per group
        *by, "v", "count_below", last.alias("last"), F.explode(F.sequence(cell(F.col("count_below")), cell(last))).alias("cell")
    )
    wanted = places.withColumn("cell", cell(F.col("place"))).drop("n")
    return wanted.join(values, [*by, "cell"]).where("place between count_below and last")


def _places(frames: Iterator[pd.DataFrame], parts: int, replicates: int, seed: int) -> Iterator[pd.DataFrame]:
    """Places between which each quantile lies: in the group itself (replicate 0) and in its redraws."""
    part = np.arange(1, parts)
    for frame in frames:
        for exp_id, role, n in frame.itertuples(index=False):
            steps = (n - 1) * part
            below = steps // parts
            own = np.stack([below, np.minimum(below + 1, n - 1)], axis=1)
            ranks, which = np.unique(own, return_inverse=True)
            # Gaps between uniform order statistics are gamma variables over their sum.
            gaps = np.diff(np.concatenate(([0], ranks + 1, [n + 1])))
            random = np.random.default_rng([seed, int(exp_id) % (1 << 64), ROLES.index(role)])
            sums = random.standard_gamma(gaps, (replicates, len(gaps))).cumsum(axis=1)
            drawn = np.minimum((sums[:, :-1] / sums[:, -1:] * n).astype(np.int64), n - 1)
            place = np.concatenate([own.reshape(1, -1), drawn[:, which.ravel()]])
            shape = (replicates + 1, parts - 1, 2)
            columns = {
                "replicate": np.arange(replicates + 1)[:, None, None],
                "part": part[None, :, None],
                "upper": np.arange(2)[None, None],
                "place": place.reshape(shape),
                "weight": (steps % parts / parts)[None, :, None],
            }
            flat = {name: np.broadcast_to(column, shape).ravel() for name, column in columns.items()}
            yield pd.DataFrame({"exp_id": exp_id, "role": role, "n": n, **flat})
