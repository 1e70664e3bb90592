"""Well-formedness rules of the raw logs and per-day fault counts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Feed actions accepted as they are spelled, with no trimming or case folding.
FEED_ACTIONS = ("view", "like")
ATTRIBUTES = ("gender", "age", "os", "source")


def feed_reject_reason() -> Column:
    """Why a feed row is unusable, or NULL: a missing key wins over a bad action."""
    missing = F.col("user_id").isNull() | F.col("post_id").isNull() | F.col("time").isNull()
    bad_action = ~F.coalesce(F.col("action").isin(*FEED_ACTIONS), F.lit(False))
    return F.when(missing, "missing_key").when(bad_action, "bad_action")


def message_reject_reason() -> Column:
    """Why a message row is unusable, or NULL."""
    missing = F.col("user_id").isNull() | F.col("time").isNull()
    return F.when(missing, "missing_key").when(F.col("receiver_id").isNull(), "missing_receiver")


def split_rows(df: DataFrame, reason: Column) -> tuple[DataFrame, DataFrame]:
    """(good rows unchanged, bad rows with a ``reason`` column)."""
    tagged = df.withColumn("reason", reason)
    good = tagged.where(F.col("reason").isNull()).drop("reason")
    bad = tagged.where(F.col("reason").isNotNull())
    return good, bad


def log_quality(df: DataFrame, log: str, malformed: Column, late_after_seconds: int = 3600) -> DataFrame:
    """Per event day: rows, repeats, missing attributes, malformed, late and early rows.

    ``repeated_rows`` is rows minus distinct rows of the day, comparing all
    columns.  Rows are first grouped by all columns, which collapses exact
    repeats map-side, then summed per day.
    """
    cols = df.columns
    late = F.col("received_at") > F.col("time") + F.expr(f"INTERVAL {int(late_after_seconds)} SECONDS")
    flags = df.select(
        *cols,
        F.to_date("time").alias("date"),
    )
    grouped = flags.groupBy("date", *cols).agg(F.count("*").alias("_c"))
    missing = F.lit(False)
    for a in ATTRIBUTES:
        missing = missing | F.col(a).isNull()
    c = F.col("_c")
    per_day = grouped.groupBy("date").agg(
        F.sum(c).alias("rows"),
        F.sum(c - 1).alias("repeated_rows"),
        F.sum(F.when(missing, c).otherwise(0)).alias("missing_attributes"),
        F.sum(F.when(malformed, c).otherwise(0)).alias("malformed"),
        F.sum(F.when(late, c).otherwise(0)).alias("late_rows"),
        F.sum(F.when(F.col("received_at") < F.col("time"), c).otherwise(0)).alias("early_rows"),
    )
    return per_day.select(
        F.lit(log).alias("log"),
        "date",
        *[F.col(x).cast("long").alias(x) for x in ("rows", "repeated_rows", "missing_attributes", "malformed", "late_rows", "early_rows")],
    )


def feed_malformed() -> Column:
    """A feed action that is not exactly ``view`` or ``like`` (NULL included)."""
    return ~F.coalesce(F.col("action").isin(*FEED_ACTIONS), F.lit(False))


def message_malformed() -> Column:
    """A message without a recipient."""
    return F.col("receiver_id").isNull()
