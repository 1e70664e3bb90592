"""Daily KPIs of the feed and the messenger, audience, new users and change.

All distinct counts are exact.  Per-day outputs hold one row per day, so
joins between them are between tables of a few hundred rows at most.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlab.functions.columns import as_date, count_equal, date_lit, day_range, ratio

FEED_KPIS = ("posts", "views", "likes", "reactions", "dau", "ctr", "likes_per_user")
MESSENGER_KPIS = ("dau_messages", "messages", "recipients", "messages_per_user", "recipients_per_user")
AUDIENCE = ("users", "users_ios", "users_android", "users_ads", "users_organic", "gender_0", "gender_1")
NEW_USERS = ("new_users", "new_users_ads", "new_users_organic")
KPI_COLUMNS = AUDIENCE + NEW_USERS + FEED_KPIS + MESSENGER_KPIS
RATIO_COLUMNS = ("ctr", "likes_per_user", "messages_per_user", "recipients_per_user")

# The report's chart sets: chart name and the KPI lines drawn on it.
CHART_SETS = (
    ("feed", ("dau", "views", "likes", "ctr")),
    ("messenger", ("dau_messages", "messages", "messages_per_user")),
    ("audience_os", ("users", "users_ios", "users_android")),
    ("audience_gender", ("users", "gender_0", "gender_1")),
    ("new_users", ("new_users", "new_users_ads", "new_users_organic")),
    ("audience_channel", ("users", "users_ads", "users_organic")),
)

# Metrics of the daily digest, in message order.
DIGEST_METRICS = (
    "dau",
    "views",
    "likes",
    "likes_per_user",
    "reactions",
    "posts",
    "ctr",
    "dau_messages",
    "messages",
    "messages_per_user",
    "users",
    "users_ios",
    "users_android",
    "new_users",
    "new_users_ads",
    "new_users_organic",
)


def feed_kpis(feed: DataFrame, from_date=None, to_date=None) -> DataFrame:
    """Per day: distinct posts and users, exact-spelling views and likes, CTR in percent."""
    rows = day_range(feed, from_date, to_date).withColumn("date", F.to_date("time"))
    agg = rows.groupBy("date").agg(
        F.count_distinct("post_id").alias("posts"),
        count_equal("action", "view").alias("views"),
        count_equal("action", "like").alias("likes"),
        F.count_distinct("user_id").alias("dau"),
    )
    return agg.select(
        "date",
        "posts",
        "views",
        "likes",
        (F.col("views") + F.col("likes")).alias("reactions"),
        "dau",
        (F.lit(100.0) * ratio("likes", "views")).alias("ctr"),
        ratio("likes", "dau").alias("likes_per_user"),
    )


def messenger_kpis(msgs: DataFrame, from_date=None, to_date=None) -> DataFrame:
    """Per day: distinct senders, messages, distinct recipients and per-sender ratios."""
    rows = day_range(msgs, from_date, to_date).withColumn("date", F.to_date("time"))
    agg = rows.groupBy("date").agg(
        F.count_distinct("user_id").alias("dau_messages"),
        F.count("*").alias("messages"),
        F.count_distinct("receiver_id").alias("recipients"),
    )
    return agg.select(
        "date",
        "dau_messages",
        "messages",
        "recipients",
        ratio("messages", "dau_messages").alias("messages_per_user"),
        ratio("recipients", "dau_messages").alias("recipients_per_user"),
    )


def combined_user_days(feed: DataFrame, msgs: DataFrame, from_date=None, to_date=None) -> DataFrame:
    """Distinct (date, user, os, source, gender) of each log, stacked with a ``log`` tag.

    NULLs are values like any other; a combination present in both logs
    appears once per log.
    """
    cols = ["user_id", "os", "source", "gender"]

    def one(df: DataFrame, tag: str) -> DataFrame:
        rows = day_range(df, from_date, to_date).select(F.to_date("time").alias("date"), *cols)
        return rows.distinct().select(F.lit(tag).alias("log"), "date", *cols)

    return one(feed, "feed").unionByName(one(msgs, "messages"))


def stack_tables(frames: Sequence[DataFrame]) -> DataFrame:
    """Concatenate frames by column name, keeping duplicates; missing columns are NULL."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def _activity_rows(feed: DataFrame, msgs: DataFrame, from_date, to_date, cols: Sequence[str]) -> DataFrame:
    """Rows of both logs (messages by sender) projected to ``date`` and ``cols``."""
    parts = [
        day_range(df, from_date, to_date).select(F.to_date("time").alias("date"), *cols)
        for df in (feed, msgs)
    ]
    return parts[0].unionByName(parts[1])


def user_day_segments(feed: DataFrame, msgs: DataFrame, from_date=None, to_date=None) -> DataFrame:
    """One row per (date, user_id, source) over both logs with OS and gender flags.

    Repeated rows of a hot user collapse here, map-side, before anything
    else is shuffled.  Audience counts and new-user history both start from
    this table, so a job that needs both can compute it once.
    """
    rows = _activity_rows(feed, msgs, from_date, to_date, ["user_id", "os", "source", "gender"])
    flags = {
        "_ios": F.col("os") == "iOS",
        "_android": F.col("os") == "Android",
        "_g0": F.col("gender") == 0,
        "_g1": F.col("gender") == 1,
    }
    return rows.groupBy("date", "user_id", "source").agg(
        *[F.max(F.when(cond, 1).otherwise(0)).alias(name) for name, cond in flags.items()]
    )


def active_users(feed: DataFrame, msgs: DataFrame, from_date=None, to_date=None, segments: DataFrame | None = None) -> DataFrame:
    """Per day, distinct users of either product, in total and per segment.

    A user counts in every segment any of their rows matches exactly
    (``iOS``/``Android``, ``ads``/``organic``, gender 0/1), so the halves of a
    split may overlap.  Rows are first reduced to one row of segment flags
    per user and day, which avoids one expansion per distinct count.
    ``segments`` is a :func:`user_day_segments` table to start from.
    """
    seg = segments if segments is not None else user_day_segments(feed, msgs, from_date, to_date)
    per_user = seg.groupBy("date", "user_id").agg(
        F.max("_ios").alias("users_ios"),
        F.max("_android").alias("users_android"),
        F.max(F.when(F.col("source") == "ads", 1).otherwise(0)).alias("users_ads"),
        F.max(F.when(F.col("source") == "organic", 1).otherwise(0)).alias("users_organic"),
        F.max("_g0").alias("gender_0"),
        F.max("_g1").alias("gender_1"),
    )
    segments_out = ("users_ios", "users_android", "users_ads", "users_organic", "gender_0", "gender_1")
    return per_user.groupBy("date").agg(
        F.count("*").alias("users"),
        *[F.sum(name).cast("long").alias(name) for name in segments_out],
    )


def first_seen(feed: DataFrame, msgs: DataFrame, as_of, lookback: int = 120, keys: Sequence[str] = ("user_id", "source")) -> DataFrame:
    """Earliest active day per ``keys`` within days ``as_of - lookback .. as_of - 1``.

    NULL ``source`` is a value of its own.  A user who switched channel has
    one row per channel.
    """
    as_of = as_date(as_of)
    lo, hi = as_of - dt.timedelta(days=lookback), as_of - dt.timedelta(days=1)
    rows = _activity_rows(feed, msgs, lo, hi, list(keys))
    return rows.groupBy(*keys).agg(F.min("date").alias("first_date"))


def _new_user_counts(rows: DataFrame, date_col: str) -> DataFrame:
    flags = rows.groupBy(date_col, "user_id").agg(
        F.max(F.when(F.col("source") == "ads", 1).otherwise(0)).alias("ads"),
        F.max(F.when(F.col("source") == "organic", 1).otherwise(0)).alias("organic"),
    )
    return flags.groupBy(F.col(date_col).alias("date")).agg(
        F.count("*").alias("new_users"),
        F.sum("ads").cast("long").alias("new_users_ads"),
        F.sum("organic").cast("long").alias("new_users_organic"),
    )


def new_users(seen: DataFrame, as_of, days: int = 7) -> DataFrame:
    """Per first-seen day of the last ``days`` days: new users in total and by channel.

    A user new with two channels on one day counts once in the total.
    """
    as_of = as_date(as_of)
    lo, hi = as_of - dt.timedelta(days=days), as_of - dt.timedelta(days=1)
    recent = seen.where(F.col("first_date").between(date_lit(lo), date_lit(hi)))
    return _new_user_counts(recent, "first_date")


def new_users_history(feed: DataFrame, msgs: DataFrame, lookback: int = 120, segments: DataFrame | None = None) -> DataFrame:
    """New users of every day, each day judged by a report run the next morning.

    A (user, source) is new on day d when it was active on d and not in the
    ``lookback - 1`` days before.  The previous active day comes from a
    window per (user, source) over its distinct active days, whose size is
    bounded by the number of days in the logs.  ``segments`` is a
    :func:`user_day_segments` table over all days to start from.
    """
    seg = segments if segments is not None else user_day_segments(feed, msgs)
    days = seg.select("date", "user_id", "source")
    prev = F.lag("date").over(Window.partitionBy("user_id", "source").orderBy("date"))
    marked = days.withColumn("_prev", prev)
    fresh = marked.where(F.col("_prev").isNull() | (F.datediff("date", "_prev") >= lookback))
    return _new_user_counts(fresh, "date")


def kpi_table(
    audience: DataFrame,
    new: DataFrame,
    feed: DataFrame,
    messenger: DataFrame,
    how: str = "inner",
) -> DataFrame:
    """Join the four per-day parts on ``date`` into one row per day.

    ``how="inner"`` drops a day missing from any part.  ``how="full"`` keeps
    it, with missing counts as 0 and missing ratios NULL.  Each part holds
    one row per day, so the joins are tiny and broadcast.
    """
    out = audience
    for part in (new, feed, messenger):
        out = out.join(F.broadcast(part), "date", how)
    cols = []
    for c in KPI_COLUMNS:
        if how != "inner" and c not in RATIO_COLUMNS:
            cols.append(F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c))
        else:
            cols.append(F.col(c))
    return out.select("date", *cols)


def kpi_long(kpis: DataFrame, metrics: Sequence[str] = KPI_COLUMNS, id_cols: Sequence[str] = ("date",)) -> DataFrame:
    """Wide KPI rows to ``(id_cols, metric, value)`` with ``value`` as a double."""
    wide = kpis.select(*id_cols, *[F.col(m).cast("double").alias(m) for m in metrics])
    return wide.unpivot(list(id_cols), list(metrics), "metric", "value")


def period_change(long: DataFrame, offset_days: int = 1, date_col: str = "date") -> DataFrame:
    """Change of each metric against ``offset_days`` calendar days earlier.

    The previous value is looked up by calendar day, not as the previous
    row, so a gap in the series gives a NULL change.  ``direction`` is
    ``up``, ``down`` or ``flat``.  The window holds one row per day and
    metric, bounded by the length of the series.
    """
    w = (
        Window.partitionBy("metric")
        .orderBy(F.unix_date(F.col(date_col)))
        .rangeBetween(-offset_days, -offset_days)
    )
    prev = F.first("value").over(w)
    out = long.withColumn("previous_value", prev)
    change = F.try_divide(F.col("value") - F.col("previous_value"), F.col("previous_value"))
    change = F.when(F.col("previous_value") != 0, change)
    out = out.withColumn("change", change)
    return out.withColumn(
        "direction",
        F.when(F.col("change") > 0, "up").when(F.col("change") < 0, "down").otherwise("flat"),
    )


def reported_in_time(log: DataFrame, hours: int = 35) -> DataFrame:
    """Rows that had arrived ``hours`` after the start of their day; 35 is 11:00 on the next morning."""
    deadline = F.to_date("time").cast("timestamp_ntz") + F.make_dt_interval(hours=F.lit(hours))
    return log.where(F.col("received_at") < deadline)


def restatement(reported: DataFrame, final: DataFrame) -> DataFrame:
    """Each day's metric as first reported beside its final value, with the relative change.

    Both come from :func:`kpi_long`.  ``reported`` is null for a day without
    any row in time, and ``change`` where there is nothing to compare with.
    """
    first = reported.withColumnRenamed("value", "reported")
    return final.join(first, ["date", "metric"], "left").select(
        "date", "metric", "reported", F.col("value").alias("final"), (ratio("value", "reported") - 1).alias("change")
    )


def chart_series(kpis: DataFrame) -> DataFrame:
    """The report's chart data: one row per (chart, metric, date)."""
    entries = [
        F.struct(F.lit(chart).alias("chart"), F.lit(m).alias("metric"), F.col(m).cast("double").alias("value"))
        for chart, metrics in CHART_SETS
        for m in metrics
    ]
    return kpis.select("date", F.inline(F.array(*entries))).select("chart", "metric", "date", "value")


def _fmt_number(col) -> F.Column:
    """Integers without decimals, ratios with two."""
    return F.when(col == F.floor(col), F.format_number(col, 0)).otherwise(F.format_number(col, 2))


def daily_digest(kpis: DataFrame, as_of) -> DataFrame:
    """Yesterday's digest metrics with day-over-day change, as message rows.

    The current day is ``as_of - 1`` and the previous one the calendar day
    before.  ``total_events`` (reactions + messages) is reported without a
    change.  No rows when the current day is missing.
    """
    as_of = as_date(as_of)
    current, previous = as_of - dt.timedelta(days=1), as_of - dt.timedelta(days=2)
    two_days = kpis.where(F.col("date").between(date_lit(previous), date_lit(current)))
    with_total = two_days.withColumn("total_events", F.col("reactions") + F.col("messages"))
    long = kpi_long(with_total, list(DIGEST_METRICS) + ["total_events"])
    cur = long.where(F.col("date") == date_lit(current)).select("metric", "value")
    prev = long.where(F.col("date") == date_lit(previous)).select(
        "metric", F.col("value").alias("previous_value")
    )
    rows = cur.join(prev, "metric", "left")
    no_change = F.col("metric") == "total_events"
    rows = rows.withColumn("previous_value", F.when(~no_change, F.col("previous_value")))
    change = F.when(
        F.col("previous_value") != 0,
        F.try_divide(F.col("value") - F.col("previous_value"), F.col("previous_value")),
    )
    rows = rows.withColumn("change", change)
    direction = F.when(F.col("change") > 0, "up").when(F.col("change") < 0, "down").otherwise("flat")
    rows = rows.withColumn("direction", F.when(~no_change, direction))
    shown = F.coalesce(_fmt_number(F.col("value")), F.lit("n/a"))
    pct = F.format_string("%+.2f%%", F.round(F.col("change") * 100, 2))
    message = F.when(
        F.col("change").isNotNull(),
        F.format_string("%s: %s (%s vs previous day)", F.col("metric"), shown, pct),
    ).otherwise(F.format_string("%s: %s", F.col("metric"), shown))
    return rows.select(
        date_lit(current).alias("report_date"),
        "metric",
        "value",
        "previous_value",
        "change",
        "direction",
        message.alias("message"),
    )
