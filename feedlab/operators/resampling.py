"""Bootstrap and subsampling, with all replicates in one job.

Users who cannot be told apart are drawn together: what matters is how many of
them a replicate holds, and that number is one draw.  So the work follows the
distinct values, not the users.  Random generators are seeded by the seed and
by what is drawn (a value, a replicate), so results do not depend on
partitioning.  Tasks add up their part of every replicate before any shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StructType

from feedlab.functions.columns import ratio
from feedlab.operators.ranking import exclusive_running_sums

BLOCK_VALUES = 4096
"""Distinct values that are drawn from in one task."""
SPANS = 16
"""Parts that the replicates are dealt to."""
_DRAWS = 1 << 21


def _generator(*keys: int) -> np.random.Generator:
    return np.random.default_rng([int(key) % (1 << 64) for key in keys])


def _spread(df: DataFrame) -> DataFrame:
    """Spread a small table over all cores before it is multiplied."""
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism)


def poisson_bootstrap(
    units: DataFrame,
    replicates: int = 2000,
    seed: int = 0,
    by: Sequence[str] = ("exp_group",),
    num: str = "likes",
    den: str = "views",
) -> DataFrame:
    """Replicates of each group's pooled ratio ``sum(w num) / sum(w den)``.

    Every unit has an independent Poisson(1) weight ``w`` per replicate.  The
    weights of ``c`` units with equal ``num`` and ``den`` add up to a Poisson(c)
    number, which is drawn at once.  Returns ``(by..., replicate, ctr)`` with
    replicate 1..R; ctr is NULL when the weighted denominator is 0.
    """
    keys = [*by, num, den]
    equal = units.groupBy(keys).agg(F.count("*").alias("_units")).withColumn("_key", F.xxhash64(*keys))
    fields = [*units.select(*by).schema.fields]
    schema = StructType(fields).add("replicate", IntegerType()).add("_n", DoubleType()).add("_d", DoubleType())

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[tuple, np.ndarray] = {}
        for batch in batches:
            for *group, a, b, count, key in zip(*(column.to_pylist() for column in batch.columns)):
                weight = _generator(seed, key).poisson(count, replicates)
                total = sums.setdefault(tuple(group), np.zeros((2, replicates)))
                total += weight * np.array([[a or 0], [b or 0]], float)
        for group, (n, d) in sums.items():
            columns = [pa.array([value] * replicates, kind.type) for value, kind in zip(group, batch.schema)]
            columns += [pa.array(np.arange(1, replicates + 1, dtype=np.int32)), pa.array(n), pa.array(d)]
            yield pa.RecordBatch.from_arrays(columns, schema.fieldNames())

    parts = _spread(equal).mapInArrow(weigh, schema)
    total = parts.groupBy(*by, "replicate").agg(F.sum("_n").alias("_n"), F.sum("_d").alias("_d"))
    return total.select(*by, "replicate", ratio("_n", "_d").alias("ctr"))


def bootstrap_summary(replicates: DataFrame, value: str = "ctr", series: str = "series") -> DataFrame:
    """Mean, 2.5% and 97.5% percentiles, min and max per series.

    The inputs hold one row per series and replicate, a number set by the
    caller rather than by the data, so exact percentiles are cheap.
    """
    return replicates.groupBy(series).agg(*_summary(value))


SUMMARY = ("mean", "lower", "upper", "min", "max")


def _summary(value: str) -> list[Column]:
    return [
        F.avg(value).alias("mean"),
        F.percentile(value, 0.025).alias("lower"),
        F.percentile(value, 0.975).alias("upper"),
        F.min(value).alias("min"),
        F.max(value).alias("max"),
    ]


def bootstrap_compare(boot: DataFrame, control: int, treatment: int, group: str = "exp_group") -> DataFrame:
    """Summaries of the control, the treatment and their per-replicate difference.

    ``overlap`` is true when the two groups' percentile intervals intersect;
    it repeats on every row.
    """
    pair = boot.groupBy("replicate").agg(
        F.max(F.when(F.col(group) == control, F.col("ctr"))).alias("control"),
        F.max(F.when(F.col(group) == treatment, F.col("ctr"))).alias("treatment"),
    )
    pair = pair.withColumn("difference", F.col("treatment") - F.col("control"))
    names = ("control", "treatment", "difference")
    # All series are summed up in one row, so that the replicates are drawn once.
    row = pair.agg(*[F.struct(F.lit(name).alias("series"), *_summary(name)).alias(name) for name in names])
    lower = F.greatest("control.lower", "treatment.lower")
    overlap = (lower <= F.least("control.upper", "treatment.upper")).alias("overlap")
    return row.select(overlap, F.inline(F.array(*names))).select("series", *SUMMARY, "overlap")


def dense_index(df: DataFrame, by: Sequence[str], order_col: str, name: str = "idx") -> DataFrame:
    """Number rows 0..n-1 within ``by`` in the order of the unique ``order_col``."""
    ones = df.withColumn("_one", F.lit(1))
    out = exclusive_running_sums(ones, by, order_col, ["_one"])
    return out.withColumnRenamed("_one_below", name).drop("_one")


def bootstrap_means(spark: SparkSession, values: DataFrame, value: str, replicates: int = 10000, seed: int = 0) -> DataFrame:
    """Means of full-size resamples with replacement: ``(replicate, mean_<value>)``.

    Each replicate draws n of the n values uniformly with replacement.  How
    many of these draws fall on each block of distinct values, and then on each
    value of a block, are multinomial numbers and are drawn as such.
    """
    counted = values.where(F.col(value).isNotNull()).groupBy(F.col(value).cast("double").alias("_v")).agg(F.count("*").alias("_units"))
    block = F.floor(F.col("idx") / BLOCK_VALUES).cast("long").alias("_block")
    blocks = dense_index(counted, [], "_v").groupBy(block).agg(
        F.sum("_units").alias("_n"), F.sort_array(F.collect_list(F.struct("_v", "_units"))).alias("_values")
    )
    # One number for each block of values.
    sizes = [(r["_block"], r["_n"]) for r in blocks.select("_block", "_n").orderBy("_block").collect()]
    if not sizes:
        return spark.createDataFrame([], f"replicate INT, mean_{value} DOUBLE")
    names, share = np.array([b for b, _ in sizes]), np.array([n for _, n in sizes], float)
    n = int(share.sum())

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for replicate in batch["id"].to_pylist():
                draws = _generator(seed, replicate).multinomial(n, share / n)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(draws), replicate)), pa.array(names), pa.array(draws)], ["replicate", "_block", "_draws"])

    def pick(part: pa.Table, values: pa.Table) -> pa.Table:
        """The sums of what some replicates draw from one block."""
        part, of_block = part.sort_by("replicate"), values["_values"].combine_chunks().flatten()
        v, units = (of_block.field(name).to_numpy() for name in ("_v", "_units"))
        random = _generator(seed, values["_block"][0].as_py(), values["_span"][0].as_py())
        draws, sums = part["_draws"].to_numpy(), [np.empty(0)]
        step = max(1, _DRAWS // len(v))
        for low in range(0, len(draws), step):
            sums.append(random.multinomial(draws[low : low + step], units / units.sum()) @ v)
        return pa.table({"replicate": part["replicate"], "_sum": np.concatenate(sums)})

    dealt = spark.range(1, int(replicates) + 1).mapInArrow(deal, "replicate long, _block long, _draws long")
    dealt = dealt.withColumn("_span", (F.col("replicate") % SPANS).cast("int")).groupBy("_block", "_span")
    spans = F.explode(F.sequence(F.lit(0), F.lit(SPANS - 1)))
    picked = dealt.cogroup(blocks.withColumn("_span", spans).groupBy("_block", "_span")).applyInArrow(pick, "replicate long, _sum double")
    return picked.groupBy(F.col("replicate").cast("int").alias("replicate")).agg((F.sum("_sum") / n).alias(f"mean_{value}"))


def subsample(
    units: DataFrame,
    size: int,
    replicates: int,
    seed: int = 0,
    group: str = "exp_group",
    unit: str = "user_id",
    group_sizes: dict | None = None,
) -> DataFrame:
    """Exactly ``size`` distinct units per group and replicate, without replacement.

    Returns ``(replicate, group, unit, ...)``.  The units of a group are
    numbered, and each replicate draws distinct numbers, which costs ``size x R``
    however large the group is.
    """
    if group_sizes is None:
        group_sizes = {r[group]: r["n"] for r in units.groupBy(group).agg(F.count("*").alias("n")).collect()}
    spark = units.sparkSession
    groups = [(int(g), int(n)) for g, n in group_sizes.items() if n]

    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for replicate in batch["id"].to_pylist():
                for g, n in groups:
                    drawn = _generator(seed, replicate, g).choice(n, min(size, n), replace=False, shuffle=False)
                    same = lambda number: pa.array(np.full(len(drawn), number, np.int32))
                    yield pa.RecordBatch.from_arrays([same(replicate), same(g), pa.array(drawn)], ["replicate", group, "idx"])

    drawn = spark.range(1, int(replicates) + 1).mapInArrow(draw, f"replicate int, {group} int, idx long")
    return drawn.join(dense_index(units, [group], unit), [group, "idx"]).select("replicate", *units.columns)
