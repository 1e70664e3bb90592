"""Weekly audience movement, retention and user profiles from both logs.

Messages count for their sender.  Weeks run Monday to Sunday and are named by
their Monday.  A user has at most one row per week of the logs, so windows over
one user's weeks stay small, also for a user with a tenth of all rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlab.functions.columns import ratio

CHANNELS = ("ads", "organic")


def user_weeks(feed: DataFrame, msgs: DataFrame) -> DataFrame:
    """One row per user and active week, with a flag for each channel the user came by in it."""
    rows = feed.select("user_id", "time", "source").unionByName(msgs.select("user_id", "time", "source"))
    week = F.trunc(F.to_date("time"), "week").alias("week")
    came_by = [F.coalesce(F.bool_or(F.col("source") == c), F.lit(False)).alias(c) for c in CHANNELS]
    return rows.groupBy("user_id", week).agg(*came_by)


def audience_flow(weeks: DataFrame) -> DataFrame:
    """Per week: active users, split into new, retained and returned ones, and those who left.

    ``weeks`` comes from :func:`user_weeks`.  Weeks without any user are included
    between the first and the last one; who is active in the last week has not left.
    """
    own = Window.partitionBy("user_id").orderBy("week")
    before, after = F.lag("week").over(own), F.lead("week").over(own)
    steps = weeks.select("week", before.alias("before"), after.alias("after"))
    last_week, next_week = F.date_sub("week", 7), F.date_add("week", 7)
    kinds = ("new_users", "retained", "returned", "left_users")
    kind = (
        F.when(F.col("before").isNull(), "new_users").when(F.col("before") == last_week, "retained").otherwise("returned")
    )
    came = F.struct("week", kind.alias("kind"))
    left = F.when(
        F.col("after").isNull() | (F.col("after") > next_week),
        F.struct(next_week.alias("week"), F.lit("left_users").alias("kind")),
    )
    moves = steps.select(F.inline(F.array_compact(F.array(came, left))))
    counts = moves.groupBy("week").agg(*[F.count_if(F.col("kind") == k).alias(k) for k in kinds])
    active = F.col("new_users") + F.col("retained") + F.col("returned")
    counts = counts.withColumn("active", active)
    span = counts.where("active > 0").agg(F.min("week").alias("first"), F.max("week").alias("last"))
    grid = span.select(F.explode(F.expr("sequence(first, last, interval 7 days)")).alias("week"))
    columns = ("active", *kinds)
    return grid.join(counts, "week", "left").select("week", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in columns])


def cohort_activity(weeks: DataFrame) -> DataFrame:
    """Active users per cohort and week since, in total and by the channel of the first week.

    ``weeks`` comes from :func:`user_weeks`; a user's cohort is their first week.
    """
    own = Window.partitionBy("user_id").orderBy("week")
    firsts = [F.first(c).over(own).alias(c) for c in ("week", *CHANNELS)]
    seen = weeks.select(F.col("week").alias("active_week"), *firsts)
    number = F.floor(F.datediff("active_week", "week") / 7).cast("int").alias("week_number")
    return seen.groupBy(F.col("week").alias("cohort_week"), number).agg(
        F.count("*").alias("all"), *[F.count_if(c).alias(c) for c in CHANNELS]
    )


def retention(cohorts: DataFrame, last_week: dt.date | None) -> DataFrame:
    """Share of every cohort and channel that is active in each week up to ``last_week``.

    ``cohorts`` comes from :func:`cohort_activity`.  Weeks in which nobody came back give 0.
    """
    long = cohorts.unpivot(["cohort_week", "week_number"], ["all", *CHANNELS], "channel", "active")
    sizes = long.where("week_number = 0 and active > 0").withColumnRenamed("active", "users").drop("week_number")
    n_weeks = F.floor(F.datediff(F.lit(last_week), "cohort_week") / 7).cast("int")
    grid = sizes.withColumn("week_number", F.explode(F.sequence(F.lit(0), n_weeks)))
    active = F.coalesce("active", F.lit(0))
    return grid.join(long, ["channel", "cohort_week", "week_number"], "left").select(
        "channel", "cohort_week", "week_number", "users", active.alias("active"), ratio(active, "users").alias("retention")
    )


def user_profiles(feed: DataFrame, msgs: DataFrame) -> DataFrame:
    """One row per user of either log: latest attributes, first and last activity, lifetime totals.

    Each attribute is the latest non-null value by event time, then arrival
    time, then value.  Users who only received messages have no attributes and
    no active days.
    """
    attributes = ("gender", "age", "os", "source", "exp_group")
    totals = ("views", "likes", "messages_sent", "messages_received")
    latest = [
        F.max(F.when(F.col(a).isNotNull(), F.struct("time", "received_at", F.col(a).alias("value")))).alias(a)
        for a in attributes
    ]

    def per_day(log: DataFrame, counts: dict) -> DataFrame:
        """Rows of a log collapsed to one per user and day, so that busy users weigh no more than others."""
        log = log.withColumns({a: F.lit(None).cast("int") for a in attributes if a not in log.columns})
        return log.groupBy("user_id", F.to_date("time").alias("date")).agg(
            *latest,
            F.min("time").alias("first_active"),
            F.max("time").alias("last_active"),
            *[counts.get(t, F.sum(F.lit(0))).cast("long").alias(t) for t in totals],
        )

    days = per_day(
        feed, {"views": F.count_if(F.col("action") == "view"), "likes": F.count_if(F.col("action") == "like")}
    ).unionByName(per_day(msgs, {"messages_sent": F.count("*")}))
    received = msgs.where("receiver_id is not null").groupBy(F.col("receiver_id").alias("user_id"))
    days = days.unionByName(received.agg(F.count("*").alias("messages_received")), allowMissingColumns=True)
    users = days.groupBy("user_id").agg(
        *[F.max(a)["value"].alias(a) for a in attributes],
        F.min("first_active").alias("first_active"),
        F.max("last_active").alias("last_active"),
        F.size(F.collect_set("date")).cast("long").alias("active_days"),
        *[F.coalesce(F.sum(t), F.lit(0)).alias(t) for t in totals],
    )
    return users.where("user_id is not null")


SEGMENTS = ("all", "ios", "android", "ads", "organic", "gender_0", "gender_1")


def segment_returns(segments: DataFrame, longest: int = 28) -> DataFrame:
    """How soon users come back: ``date, segment, days, users``.

    ``segments`` is a table of :func:`feedlab.operators.kpis.user_day_segments`,
    which can be stored day by day.  A user active on a date counts for the
    ``days`` until they are next active in the segment, ``longest`` if it takes
    longer or never happens.  The result has at most ``longest`` rows per date and
    segment however many users there are, and gives exact distinct counts of any
    period up to that length.
    """
    members = {
        "all": F.lit(True),
        "ios": F.col("_ios") == 1,
        "android": F.col("_android") == 1,
        "ads": F.col("source") == "ads",
        "organic": F.col("source") == "organic",
        "gender_0": F.col("_g0") == 1,
        "gender_1": F.col("_g1") == 1,
    }
    # A bit per segment keeps the rows short that are sorted by user.
    bits = {name: 1 << i for i, name in enumerate(SEGMENTS)}
    mask = sum(F.when(members[name], bit).otherwise(0) for name, bit in bits.items())
    rows = segments.select("date", "user_id", mask.alias("mask"))
    later = Window.partitionBy("user_id").orderBy(F.desc("date")).rowsBetween(Window.unboundedPreceding, -1)

    def came_back(name: str, bit: int):
        """A second row of the same user and date comes back after 0 days, so that it does not count."""
        is_in = F.col("mask").bitwiseAND(bit) != 0
        days = F.least(F.datediff(F.min(F.when(is_in, F.col("date"))).over(later), "date"), F.lit(longest))
        return F.when(is_in, F.struct(F.lit(name).alias("segment"), days.alias("days")))

    visits = rows.select("date", "user_id", F.array(*[came_back(*item) for item in bits.items()]).alias("visits"))
    visits = visits.select("date", "user_id", F.inline(F.array_compact("visits"))).where("days > 0")
    return visits.groupBy("date", "segment", "days").agg(F.count("user_id").alias("users"))


def rolling_active_users(returns: DataFrame) -> DataFrame:
    """Daily, weekly and 28-day active users of every date and segment: ``date, segment, dau, wau, mau, stickiness``.

    ``returns`` comes from :func:`segment_returns`.  Each user counts on a date by
    their latest visit up to it, so nobody counts twice.  Dates from the first to
    the last one with any activity are there, with zeros where a segment has none.
    """
    spans = {"dau": 1, "wau": 7, "mau": 28}
    ago = returns.select("date", "segment", "users", F.explode(F.sequence(F.lit(0), F.col("days") - 1)).alias("ago"))
    counts = ago.groupBy(F.date_add("date", F.col("ago")).alias("date"), "segment").agg(
        *[F.sum(F.when(F.col("ago") < n, F.col("users"))).alias(name) for name, n in spans.items()]
    )
    days = returns.agg(F.min("date").alias("first"), F.max("date").alias("last")).where("first is not null")
    dates = days.select(F.explode(F.sequence("first", "last")).alias("date"))
    grid = dates.select("date", F.explode(F.array(*map(F.lit, SEGMENTS))).alias("segment"))
    out = grid.join(counts, ["date", "segment"], "left")
    out = out.select("date", "segment", *[F.coalesce(name, F.lit(0)).cast("long").alias(name) for name in spans])
    return out.withColumn("stickiness", ratio("dau", "mau"))
