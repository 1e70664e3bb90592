"""Profiles and distribution tables: histogram, kernel density, QQ table.

These replace the charts of an interactive analysis with tables that a
plotting tool can draw, computed on the cluster.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ByteType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    ShortType,
)

from feedlab.functions.stats import normal_quantile
from feedlab.operators.ranking import exact_quantiles, ranked_values, value_counts

_INTEGRAL = (ByteType, ShortType, IntegerType, LongType)
_FRACTIONAL = (FloatType, DoubleType)


def _distinct_key(col, data_type) -> F.Column:
    """A text key equal for equal values: doubles compare as numbers (0.0 == -0.0)."""
    if isinstance(data_type, _FRACTIONAL):
        return F.when(F.isnan(col), F.lit("NaN")).otherwise((col + F.lit(0.0)).cast("string"))
    return col.cast("string")


def profile(df: DataFrame, mean_of: str = "integral") -> DataFrame:
    """One row per column: type, counts, nulls, distinct values, range and mean.

    ``min``/``max`` are text (timestamps as ``YYYY-MM-DD HH:MM:SS``, a
    fraction only when not zero; strings compare by code point).  ``mean``
    covers integer columns (``mean_of="integral"``) or all numeric columns
    (``mean_of="numeric"``).  ``duplicate_rows`` is rows minus distinct
    rows and repeats on every row.

    Rows are first collapsed to distinct rows with their multiplicity, which
    map-side aggregation does cheaply for repeats.  Column statistics are
    then one global aggregate of the distinct rows weighted by multiplicity,
    and exact distinct counts come from unpivoting the distinct rows to
    (column, value) pairs, de-duplicated by one shuffle.
    """
    fields = df.schema.fields
    grouped = df.groupBy(*[f.name for f in fields]).agg(F.count("*").alias("_c"))
    c = F.col("_c")
    aggs = [F.coalesce(F.sum(c), F.lit(0)).alias("_rows"), F.count("*").alias("_distinct")]
    for i, f in enumerate(fields):
        col = F.col(f.name)
        numeric = isinstance(f.dataType, _INTEGRAL) or (
            mean_of == "numeric" and isinstance(f.dataType, _FRACTIONAL)
        )
        nn = F.coalesce(F.sum(F.when(col.isNotNull(), c).otherwise(0)), F.lit(0))
        mean = F.try_divide(F.sum(col.cast("double") * c), nn) if numeric else F.lit(None).cast("double")
        aggs += [
            nn.alias(f"_nn{i}"),
            F.min(col).cast("string").alias(f"_mn{i}"),
            F.max(col).cast("string").alias(f"_mx{i}"),
            mean.alias(f"_av{i}"),
        ]
    wide = grouped.agg(*aggs)
    entries = [
        F.struct(
            F.lit(i).alias("_idx"),
            F.lit(f.name).alias("column_name"),
            F.lit(f.dataType.simpleString()).alias("column_type"),
            F.col(f"_nn{i}").cast("long").alias("non_null_count"),
            F.col(f"_mn{i}").alias("min"),
            F.col(f"_mx{i}").alias("max"),
            F.col(f"_av{i}").alias("mean"),
        )
        for i, f in enumerate(fields)
    ]
    long = wide.select("_rows", "_distinct", F.inline(F.array(*entries)))
    # Keeping the multiplicity in the plan lets this branch reuse the shuffle above.
    pairs = grouped.where(c > 0).select(
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(i).alias("_idx"), _distinct_key(F.col(f.name), f.dataType).alias("_v"))
                    for i, f in enumerate(fields)
                ]
            )
        )
    ).where(F.col("_v").isNotNull())
    distinct = pairs.distinct().groupBy("_idx").agg(F.count("*").alias("distinct_count"))
    out = long.join(F.broadcast(distinct), "_idx", "left")
    rows = F.col("_rows")
    nulls = rows - F.col("non_null_count")
    dups = rows - F.col("_distinct")
    return out.select(
        "column_name",
        "column_type",
        "non_null_count",
        F.coalesce(F.col("distinct_count"), F.lit(0)).alias("distinct_count"),
        nulls.cast("long").alias("null_count"),
        F.try_divide(nulls.cast("double"), rows.cast("double")).alias("null_share"),
        "min",
        "max",
        "mean",
        dups.cast("long").alias("duplicate_rows"),
        F.try_divide(dups.cast("double"), rows.cast("double")).alias("duplicate_share"),
    )


def histogram_edges(n: int, lo: float, hi: float, q1: float | None, q3: float | None) -> tuple[int, float, float]:
    """Bin count and outer edges for ``n`` values in ``[lo, hi]`` with quartiles q1, q3.

    Width ``w = min(r / (log2 n + 1), 2 IQR n^(-1/3))``, Sturges alone if the
    IQR is 0; ``k = ceil(r / w)``, at least 1.  A zero range gives one bin
    ``[lo - 0.5, lo + 0.5]``.
    """
    r = hi - lo
    if r <= 0:
        return 1, lo - 0.5, lo + 0.5
    width = r / (math.log2(n) + 1.0)
    iqr = (q3 or 0.0) - (q1 or 0.0)
    if iqr > 0:
        width = min(width, 2.0 * iqr * n ** (-1.0 / 3.0))
    return max(1, math.ceil(r / width)), lo, hi


def histogram(df: DataFrame, value: str, by: Sequence[str] = ("exp_group",)) -> DataFrame:
    """Counts and probabilities per bin, with edges shared by all groups.

    Over all non-null values pooled (n values, range r) the edges follow
    :func:`histogram_edges`; each bin is closed on the left and the last
    also on the right.  Every group gets every bin, empty or not.  The
    pooled count, range and quartiles are a handful of numbers, computed
    first and inlined into the binning projection.
    """
    by = list(by)
    vals = df.where(F.col(value).isNotNull()).select(*by, F.col(value).cast("double").alias("_v"))
    stats = vals.agg(F.count("*").alias("n"), F.min("_v").alias("lo"), F.max("_v").alias("hi")).first()
    spark = df.sparkSession
    if not stats["n"]:
        return spark.createDataFrame([], df.select(*by).schema).select(
            *by,
            F.lit(None).cast("int").alias("bin"),
            F.lit(None).cast("double").alias("lower"),
            F.lit(None).cast("double").alias("upper"),
            F.lit(None).cast("long").alias("count"),
            F.lit(None).cast("double").alias("probability"),
        )
    quart = exact_quantiles(vals, [], "_v", [0.25, 0.75], ["q1", "q3"]).first()
    bins, lo, hi = histogram_edges(stats["n"], stats["lo"], stats["hi"], quart["q1"], quart["q3"])
    k, lo_l, span = F.lit(bins), F.lit(float(lo)), F.lit(float(hi - lo))

    def lower(b):
        return lo_l + span * (b - 1) / k

    def upper(b):
        return F.when(b == k, F.lit(float(hi))).otherwise(lower(b + 1))

    # The arithmetic guess, corrected to the edges as computed for the
    # output so that a value on an edge starts the next bin.
    b = F.least(k, F.greatest(F.lit(1), (F.floor((F.col("_v") - lo_l) / span * k) + 1).cast("int")))
    tagged = vals.withColumn("_b", b)
    tagged = tagged.withColumn(
        "_b", F.when((F.col("_b") > 1) & (F.col("_v") < lower(F.col("_b"))), F.col("_b") - 1).otherwise(F.col("_b"))
    )
    tagged = tagged.withColumn(
        "_b", F.when((F.col("_b") < k) & (F.col("_v") >= upper(F.col("_b"))), F.col("_b") + 1).otherwise(F.col("_b"))
    )
    counts = tagged.groupBy(*by, "_b").agg(F.count("*").alias("count"))
    group_n = vals.groupBy(*by).agg(F.count("*").alias("_gn"))
    grid = group_n.select(*by, "_gn", F.explode(F.sequence(F.lit(1), k)).alias("bin"))
    out = grid.join(counts.withColumnRenamed("_b", "bin"), [*by, "bin"], "left")
    bin_col = F.col("bin")
    return out.select(
        *by,
        bin_col.cast("int").alias("bin"),
        lower(bin_col).alias("lower"),
        upper(bin_col).alias("upper"),
        F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"),
        (F.coalesce(F.col("count"), F.lit(0)) / F.col("_gn")).alias("probability"),
    )


KERNEL_REACH = 8.5
"""Bandwidths from which a Gaussian kernel is below 1e-15 of its peak."""


def density(df: DataFrame, value: str, by: Sequence[str] = ("exp_group",), points: int = 200) -> DataFrame:
    """Gaussian kernel density per group on ``points`` equally spaced x.

    Scott's bandwidth ``h = sd n^(-1/5)`` (sd with divisor n - 1); the grid
    runs from the group's min to its max.  Groups with fewer than two values
    or sd 0 give no rows.  Values are collapsed to counts first.  Each distinct
    value then adds to the grid points within ``KERNEL_REACH`` bandwidths only,
    as its share of others rounds to zero.  Bandwidths shrink as groups grow,
    and so does the number of points that a value reaches.
    """
    by = list(by)
    vals = df.where(F.col(value).isNotNull()).select(*by, F.col(value).cast("double").alias("_v"))
    stats = vals.groupBy(*by).agg(
        F.count("*").alias("_n"),
        F.stddev_samp("_v").alias("_sd"),
        F.min("_v").alias("_min"),
        F.max("_v").alias("_max"),
    ).where((F.col("_n") >= 2) & (F.col("_sd") > 0))
    stats = stats.withColumn("_h", F.col("_sd") * F.pow(F.col("_n").cast("double"), -0.2))
    step = (F.col("_max") - F.col("_min")) / float(points - 1)
    x = F.col("_min") + (F.col("_max") - F.col("_min")) * (F.col("point") - 1) / float(points - 1)
    counts = value_counts(vals, by, "_v").join(F.broadcast(stats), by)  # one row of figures per group
    place, reach = (F.col("_v") - F.col("_min")) / step + 1, KERNEL_REACH * F.col("_h") / step
    first = F.greatest(F.lit(1), F.floor(place - reach).cast("int"))
    last = F.least(F.lit(int(points)), F.ceil(place + reach).cast("int"))
    near = counts.withColumn("point", F.explode(F.sequence(first, last)))
    kernel = F.col("count") * F.exp(-0.5 * F.pow((x - F.col("_v")) / F.col("_h"), 2))
    sums = near.groupBy(*by, "point").agg(F.sum(kernel).alias("_s"))
    grid = stats.withColumn("point", F.explode(F.sequence(F.lit(1), F.lit(int(points)))))
    return grid.join(sums, [*by, "point"], "left").select(
        *by,
        F.col("point").cast("int").alias("point"),
        x.alias("x"),
        (F.coalesce("_s", F.lit(0.0)) / (F.col("_n") * F.col("_h") * math.sqrt(2 * math.pi))).alias("density"),
    )


def qq_table(df: DataFrame, value: str, by: Sequence[str] = ("exp_group",), dist: str = "normal") -> DataFrame:
    """Sorted values against theoretical quantiles, with the fitted line.

    Rank i runs 1..n over the sorted values (ties take consecutive ranks).
    Filliben positions: ``m_n = 0.5^(1/n)``, ``m_1 = 1 - m_n``, otherwise
    ``(i - 0.3175) / (n + 0.365)``.  ``quantile`` is the standard normal
    quantile of ``m`` (``dist="normal"``) or ``m`` itself
    (``dist="uniform"``).  ``slope``, ``intercept`` and ``r`` of the
    least-squares line of value on quantile repeat on every row.
    """
    if dist not in ("normal", "uniform"):
        raise ValueError(f"unknown distribution {dist!r}")
    by = list(by)
    ranked = ranked_values(df, by, value)
    present = df.where(F.col(value).isNotNull())
    if by:
        ranked = ranked.join(F.broadcast(present.groupBy(*by).agg(F.count("*").alias("_n"))), by)
    else:
        ranked = ranked.withColumn("_n", F.lit(present.count()))
    n = F.col("_n").cast("double")
    i = F.col("rank").cast("double")
    last = F.pow(F.lit(0.5), 1.0 / n)
    m = F.when(F.col("rank") == F.col("_n"), last).when(F.col("rank") == 1, 1.0 - last).otherwise(
        (i - 0.3175) / (n + 0.365)
    )
    pts = ranked.select(
        *by,
        F.col("rank").cast("long").alias("rank"),
        F.col(value).cast("double").alias("value"),
        (normal_quantile(m) if dist == "normal" else m).alias("quantile"),
    )
    fit_cols = [
        F.regr_slope("value", "quantile").alias("slope"),
        F.regr_intercept("value", "quantile").alias("intercept"),
        # As corr(), but null where all values of a group are equal.
        F.try_divide(
            F.covar_pop("value", "quantile"), F.stddev_pop("value") * F.stddev_pop("quantile")
        ).alias("r"),
    ]
    if by:
        out = pts.join(F.broadcast(pts.groupBy(*by).agg(*fit_cols)), by)
    else:
        fit = pts.agg(*fit_cols).first()
        out = pts.select("*", *[F.lit(fit[c]).cast("double").alias(c) for c in ("slope", "intercept", "r")])
    return out.select(*by, "rank", "value", "quantile", "slope", "intercept", "r")
