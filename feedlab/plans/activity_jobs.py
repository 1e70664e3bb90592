"""Per-user activity and the daily dimension table (load, backfill, reruns)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlab.functions.columns import as_date, date_lit
from feedlab.operators import activity as act
from feedlab.plans import inputs
from feedlab.sources.schemas import ROLLUP_SCHEMA
from feedlab.sources.tables import ensure_table, work_dir, write_partitions

ROLLUP_COLUMNS = ["event_date", "dimension", "dimension_value", *act.MEASURES]
DEFAULT_AS_OF = "2025-04-15"


def user_feed_activity(spark: SparkSession, data_dir: str, from_date=None, to_date=None) -> DataFrame:
    """Views and likes per day, user and reported attributes."""
    return act.user_feed_activity(inputs.feed(spark, data_dir), from_date, to_date)


def messages_sent_per_user(spark: SparkSession, data_dir: str, from_date=None, to_date=None) -> DataFrame:
    """Messages sent and distinct recipients per sender and day."""
    return act.messages_sent(inputs.messages(spark, data_dir), from_date, to_date)


def messages_received_per_user(spark: SparkSession, data_dir: str, from_date=None, to_date=None) -> DataFrame:
    """Messages received and distinct senders per recipient and day."""
    return act.messages_received(inputs.messages(spark, data_dir), from_date, to_date)


def user_message_activity(spark: SparkSession, data_dir: str, from_date=None, to_date=None) -> DataFrame:
    """Per sender and day: sent figures with the user's received figures attached."""
    msgs = inputs.messages(spark, data_dir)
    out = act.user_message_activity(
        act.messages_sent(msgs, from_date, to_date), act.messages_received(msgs, from_date, to_date)
    )
    return out.select("event_date", "user_id", "messages_sent", "users_sent", "messages_received", "users_received")


def user_daily_activity(spark: SparkSession, data_dir: str, from_date=None, to_date=None) -> DataFrame:
    """Feed and messenger activity side by side per user and day."""
    feed, msgs = inputs.feed(spark, data_dir), inputs.messages(spark, data_dir)
    msg_act = act.user_message_activity(
        act.messages_sent(msgs, from_date, to_date), act.messages_received(msgs, from_date, to_date)
    )
    return act.user_daily_activity(act.user_feed_activity(feed, from_date, to_date), msg_act)


def _day_before(as_of) -> dt.date:
    return as_date(as_of) - dt.timedelta(days=1)


def rollup_for_days(spark: SparkSession, data_dir: str, from_date, to_date, received="senders", keep_unknown=False) -> DataFrame:
    """The dimension table of every day in ``[from_date, to_date]`` (not written)."""
    out = act.daily_rollup(
        inputs.feed(spark, data_dir),
        inputs.messages(spark, data_dir),
        from_date,
        to_date,
        received=received,
        keep_unknown=keep_unknown,
    )
    return out.select(*ROLLUP_COLUMNS)


def load_days(spark: SparkSession, data_dir: str, target: str, from_date, to_date, mode: str = "replace") -> None:
    """Compute the dimension table for ``[from_date, to_date]`` and write it to ``target``.

    The table is created if absent; the range's day partitions are replaced
    (``mode="replace"``) so that a rerun, a retry or a restart after a stop
    never duplicates a day, and other days stay untouched.
    """
    ensure_table(spark, target, ROLLUP_SCHEMA)
    rows = rollup_for_days(spark, data_dir, from_date, to_date)
    # The table holds one row per day and dimension value (about a hundred
    # a day at any event volume), so a single writer keeps files few.
    rows = rows.select(*[f.name for f in ROLLUP_SCHEMA.fields])
    # A row without a dimension marks each day as loaded, so that a day whose
    # log rows are gone is replaced as well.
    days = F.explode(F.sequence(date_lit(as_date(from_date)), date_lit(as_date(to_date)))).alias("event_date")
    rows = rows.unionByName(spark.range(1).select(days), allowMissingColumns=True).repartition(1)
    write_partitions(rows, target, ("event_date",), mode)


def read_rollup(spark: SparkSession, target: str) -> DataFrame:
    """The dimension table stored at ``target``."""
    rows = spark.read.schema(ROLLUP_SCHEMA).parquet(target)
    return rows.where(F.col("dimension").isNotNull()).select(*ROLLUP_COLUMNS)


def daily_dimension_rollup(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, target: str | None = None) -> DataFrame:
    """Load yesterday's (``as_of - 1``) dimension rows and return the stored day."""
    target = target or work_dir(spark, "daily_dimension_rollup")
    day = _day_before(as_of)
    load_days(spark, data_dir, target, day, day)
    return read_rollup(spark, target).where(F.col("event_date") == date_lit(day))


def daily_rollup_backfill(
    spark: SparkSession,
    data_dir: str,
    from_date="2025-01-01",
    to_date="2025-05-31",
    target: str | None = None,
) -> DataFrame:
    """Rebuild the dimension table for a whole range of days in one job."""
    target = target or work_dir(spark, "daily_rollup_backfill")
    load_days(spark, data_dir, target, from_date, to_date)
    lo, hi = as_date(from_date), as_date(to_date)
    return read_rollup(spark, target).where(F.col("event_date").between(date_lit(lo), date_lit(hi)))


def daily_rollup_rerun_safe(
    spark: SparkSession,
    data_dir: str,
    day1="2025-04-14",
    day2="2025-04-15",
    target: str | None = None,
) -> DataFrame:
    """Load day1, day1 again (a retry), then day2; return the table's final content."""
    target = target or work_dir(spark, "daily_rollup_rerun_safe")
    for day in (day1, day1, day2):
        load_days(spark, data_dir, target, day, day)
    return read_rollup(spark, target)


def daily_rollup_full_join(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Yesterday's dimension rows keeping received messages of every recipient."""
    day = _day_before(as_of)
    return rollup_for_days(spark, data_dir, day, day, received="all")


def daily_rollup_keep_unknown(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Yesterday's dimension rows with unknown attributes under a NULL value."""
    day = _day_before(as_of)
    return rollup_for_days(spark, data_dir, day, day, keep_unknown=True)
