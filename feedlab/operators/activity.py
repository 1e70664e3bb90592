"""Per-user daily activity and the daily dimension rollup.

The rollup answers "what did each gender, age and OS do yesterday?": per
user and day it counts feed views and likes and messenger traffic, joins
the two products, and sums six measures by each dimension separately.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlab.functions.columns import count_equal, day_range

MEASURES = (
    "views",
    "likes",
    "messages_received",
    "messages_sent",
    "users_received",
    "users_sent",
)
DIMENSIONS = ("gender", "age", "os")


def with_event_date(df: DataFrame, time_col: str = "time", name: str = "event_date") -> DataFrame:
    """Add the calendar day of ``time_col``."""
    return df.withColumn(name, F.to_date(time_col))


def user_feed_activity(feed: DataFrame, from_date=None, to_date=None) -> DataFrame:
    """Views and likes per day, user and reported (gender, age, os).

    Actions count only when spelled exactly ``view`` or ``like``; rows with
    other or NULL actions still create their group.  NULL attributes form
    groups of their own, and repeated rows count each time.
    """
    rows = with_event_date(day_range(feed, from_date, to_date))
    return rows.groupBy("event_date", "user_id", "gender", "age", "os").agg(
        count_equal("action", "view").alias("views"),
        count_equal("action", "like").alias("likes"),
    )


def messages_sent(msgs: DataFrame, from_date=None, to_date=None) -> DataFrame:
    """Per day and sender: messages with a recipient and distinct recipients.

    A sender whose rows all lack a recipient keeps a row with zeros.
    """
    rows = with_event_date(day_range(msgs, from_date, to_date))
    return rows.groupBy("event_date", "user_id").agg(
        F.count("receiver_id").alias("messages_sent"),
        F.count_distinct("receiver_id").alias("users_sent"),
    )


def messages_received(msgs: DataFrame, from_date=None, to_date=None) -> DataFrame:
    """Per day and recipient (as ``user_id``): messages and distinct senders."""
    rows = with_event_date(day_range(msgs, from_date, to_date)).where(F.col("receiver_id").isNotNull())
    return rows.groupBy("event_date", F.col("receiver_id").alias("user_id")).agg(
        F.count("*").alias("messages_received"),
        F.count_distinct("user_id").alias("users_received"),
    )


def user_message_activity(sent: DataFrame, received: DataFrame, how: str = "left") -> DataFrame:
    """Sent and received figures per (event_date, user_id), missing figures as 0.

    ``how="left"`` keeps senders only, so messages received by users who
    sent nothing that day are lost; ``how="full"`` keeps every recipient.
    """
    joined = sent.join(received, ["event_date", "user_id"], how)
    return joined.select(
        "event_date",
        "user_id",
        *[
            F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
            for c in ("messages_sent", "users_sent", "messages_received", "users_received")
        ],
    )


def user_daily_activity(feed_activity: DataFrame, message_activity: DataFrame) -> DataFrame:
    """Feed and messenger activity side by side per user and day.

    A full outer join on (event_date, user_id): each feed row keeps its
    attributes and gets the user's message figures for that day (repeated
    on each of the user's feed rows), and a messenger-only user gives one
    row with NULL attributes.  All six measures are never NULL.
    """
    joined = feed_activity.join(message_activity, ["event_date", "user_id"], "full")
    return joined.select(
        "event_date",
        "user_id",
        "gender",
        "age",
        "os",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in MEASURES],
    )


def dimension_rollup(
    activity: DataFrame,
    dims: Sequence[str] = DIMENSIONS,
    measures: Sequence[str] = MEASURES,
    keep_unknown: bool = False,
) -> DataFrame:
    """Sum ``measures`` per event_date by each of ``dims`` separately.

    One grouping-sets aggregation serves all dimensions, so the input is
    scanned and shuffled once.  The result is long: ``dimension`` names the
    dimension and ``dimension_value`` holds its value as text.  Rows whose
    dimension value is NULL are dropped from that dimension, unless
    ``keep_unknown`` keeps them under a NULL ``dimension_value``.
    """
    dims = list(dims)
    sets = [["event_date", d] for d in dims]
    grouped = activity.groupingSets(sets, "event_date", *dims).agg(
        *[F.coalesce(F.sum(m), F.lit(0)).cast("long").alias(m) for m in measures],
        *[F.grouping(d).alias(f"_g_{d}") for d in dims],
    )
    name = F.lit(None).cast("string")
    value = F.lit(None).cast("string")
    for d in dims:
        name = F.when(F.col(f"_g_{d}") == 0, F.lit(d)).otherwise(name)
        value = F.when(F.col(f"_g_{d}") == 0, F.col(d).cast("string")).otherwise(value)
    out = grouped.select(
        "event_date",
        name.alias("dimension"),
        value.alias("dimension_value"),
        *measures,
    )
    if not keep_unknown:
        out = out.where(F.col("dimension_value").isNotNull())
    return out


def daily_rollup(
    feed: DataFrame,
    msgs: DataFrame,
    from_date,
    to_date,
    received: str = "senders",
    keep_unknown: bool = False,
) -> DataFrame:
    """The daily dimension table for every day in ``[from_date, to_date]``.

    Per-user figures are formed within each day, never across days, so one
    job over a range equals one run per day.  ``received="senders"``
    attaches received messages only to users who also sent that day;
    ``received="all"`` keeps every recipient's figures.
    """
    how = {"senders": "left", "all": "full"}[received]
    feed_act = user_feed_activity(feed, from_date, to_date)
    msg_act = user_message_activity(
        messages_sent(msgs, from_date, to_date), messages_received(msgs, from_date, to_date), how
    )
    return dimension_rollup(user_daily_activity(feed_act, msg_act), keep_unknown=keep_unknown)
