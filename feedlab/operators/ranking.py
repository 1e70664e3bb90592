"""Distributed ordered statistics: running totals, ranks and exact quantiles.

A window ordered over a whole group runs in a single task, which does not
survive a group of a billion values.  These helpers spread the values over
range partitions and take each row's slice from the partition it lands in.
Totals per slice (a tiny table) give the offset at which a slice starts, and
windows within each slice do the rest.  A value is never split between slices,
so results are exact.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlab.sources.tables import materialize


def exclusive_running_sums(
    df: DataFrame,
    by: Sequence[str],
    order_col: str,
    sum_cols: Sequence[str],
    ranges: int | None = None,
    suffix: str = "_below",
) -> DataFrame:
    """For each row, the sums of ``sum_cols`` over rows with a smaller ``order_col``.

    Rows must be unique per ``(by, order_col)`` (collapse ties first, e.g. to
    value counts).  Adds ``<col><suffix>`` for each summed column, counting
    only strictly smaller values within the same ``by`` group.  The rows are
    spread over ``ranges`` slices, by default as many as Spark finds fit for them.
    """
    by = list(by)
    keys = [*by, order_col]
    spread = df.repartitionByRange(ranges, *keys) if ranges else df.repartitionByRange(*keys)
    # Spark draws new boundaries each time it spreads rows, so the slices are written down.
    x = materialize(spread.withColumn("_slice", F.spark_partition_id()))
    totals = x.groupBy(*by, "_slice").agg(*[F.sum(c).alias(f"_t_{c}") for c in sum_cols])
    before = Window.partitionBy(*by).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *by,
        "_slice",
        *[F.coalesce(F.sum(f"_t_{c}").over(before), F.lit(0)).alias(f"_o_{c}") for c in sum_cols],
    )
    # One row per group and slice: a small table that is broadcast.
    x = x.join(F.broadcast(offsets), [*by, "_slice"])
    inside = (
        Window.partitionBy(*by, "_slice")
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return x.select(
        *df.columns,
        *[
            (F.col(f"_o_{c}") + F.coalesce(F.sum(c).over(inside), F.lit(0))).alias(f"{c}{suffix}")
            for c in sum_cols
        ],
    )


def value_counts(df: DataFrame, by: Sequence[str], value: str) -> DataFrame:
    """Non-null ``value`` collapsed to ``(by, value, count)``."""
    return df.where(F.col(value).isNotNull()).groupBy(*by, value).agg(F.count("*").alias("count"))


def ranked_values(
    df: DataFrame,
    by: Sequence[str],
    value: str,
    chunk: int = 100_000,
) -> DataFrame:
    """One row per non-null value with its 1-based rank ``rank`` within ``by``.

    Ties take consecutive ranks.  Values are first collapsed to counts, so a
    value held by a third of all rows is one row until the ranks are
    generated; the generation is split into chunks of ``chunk`` ranks that
    are spread over tasks before they expand.
    """
    counts = value_counts(df, by, value)
    cum = exclusive_running_sums(counts, by, value, ["count"])
    pieces = cum.select(
        *by,
        value,
        "count",
        "count_below",
        F.explode(
            F.sequence(F.lit(0).cast("long"), F.floor((F.col("count") - 1) / chunk).cast("long"))
        ).alias("_piece"),
    ).repartition(df.sparkSession.sparkContext.defaultParallelism)
    start = F.col("count_below") + F.col("_piece") * chunk + 1
    stop = F.least(F.col("count_below") + F.col("count"), start + chunk - 1)
    return pieces.select(*by, value, F.explode(F.sequence(start, stop)).alias("rank"))


def _covering(pos: Column) -> Column:
    """The value row whose positions (0-based) include ``pos``."""
    return (F.col("count_below") <= pos) & (pos < F.col("count_below") + F.col("count"))


def exact_quantiles(
    df: DataFrame,
    by: Sequence[str],
    value: str,
    probs: Sequence[float],
    names: Sequence[str] | None = None,
) -> DataFrame:
    """Linearly interpolated quantiles of non-null ``value`` per ``by`` group.

    Equals ``numpy.quantile(..., method="linear")``: for probability q and n
    values, position ``h = (n - 1) q`` between order statistics
    ``floor(h)`` and ``ceil(h)`` (0-based).  Returns one row per group with
    one column per probability (named by ``names``, default ``q<index>``).
    """
    by = list(by)
    names = list(names) if names else [f"q{i}" for i in range(len(probs))]
    counts = value_counts(df, by, value)
    cum = exclusive_running_sums(counts, by, value, ["count"])
    v = F.col(value).cast("double")
    if not by:
        n = counts.agg(F.sum("count").alias("n")).first()["n"] or 0
        aggs = []
        for name, q in zip(names, probs):
            h = (n - 1) * q
            lo, hi = math.floor(h), math.ceil(h)
            at_lo = F.max(F.when(_covering(F.lit(lo)), v))
            at_hi = F.max(F.when(_covering(F.lit(hi)), v))
            aggs.append((at_lo + F.lit(h - lo) * (at_hi - at_lo)).alias(name) if n else F.lit(None).cast("double").alias(name))
        return cum.agg(*aggs)
    sizes = counts.groupBy(*by).agg(F.sum("count").alias("_n"))
    targets = sizes.select(
        *by,
        F.inline(
            F.array(*[F.struct(F.lit(i).alias("_q"), F.lit(float(q)).alias("_p")) for i, q in enumerate(probs)])
        ),
        "_n",
    )
    targets = targets.withColumn("_h", (F.col("_n") - 1) * F.col("_p")).select(
        *by, "_q", "_h", F.explode(F.array(F.floor("_h"), F.ceil("_h"))).alias("_pos")
    )
    # Targets hold two rows per group and probability: broadcast them.
    hits = cum.join(F.broadcast(targets), by).where(_covering(F.col("_pos")))
    per = hits.groupBy(*by, "_q", "_h").agg(F.min(v).alias("_lo"), F.max(v).alias("_hi"))
    per = per.withColumn("_v", F.col("_lo") + (F.col("_h") - F.floor("_h")) * (F.col("_hi") - F.col("_lo")))
    return per.groupBy(*by).agg(*[F.max(F.when(F.col("_q") == i, F.col("_v"))).alias(nm) for i, nm in enumerate(names)])
