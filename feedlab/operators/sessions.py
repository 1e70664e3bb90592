"""Visits of users to feed and messenger, cut where a user pauses.

Rows are first collapsed to cells as long as the shortest pause that ends a
visit.  No visit can end inside such a cell, so cells are all that has to be put
in order: a few dozen per user and day, also for a user with a third of all rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

COUNTS = ("actions", "views", "likes", "messages")


def _cell(gap_minutes: int) -> Column:
    return F.window("time", f"{gap_minutes} minutes").start.alias("cell")


def session_cells(feed: DataFrame, msgs: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Per user and cell: first and last time, counts, and the ``session_start`` of the visit it belongs to.

    A visit ends where the user's next row comes more than ``gap_minutes``
    later.  Messages count for their sender.
    """
    rows = feed.select("user_id", "time", "action", F.lit(0).alias("message")).unionByName(
        msgs.select("user_id", "time", F.lit(None).cast("string").alias("action"), F.lit(1).alias("message"))
    )
    cells = rows.groupBy("user_id", _cell(gap_minutes)).agg(
        F.min("time").alias("first_time"),
        F.max("time").alias("last_time"),
        F.count("*").alias("actions"),
        F.count_if(F.col("action") == "view").alias("views"),
        F.count_if(F.col("action") == "like").alias("likes"),
        F.sum("message").alias("messages"),
    )
    own = Window.partitionBy("user_id").orderBy("cell")
    pause = F.col("first_time") - F.lag("last_time").over(own)
    goes_on = F.coalesce(pause <= F.expr(f"INTERVAL '{gap_minutes}' MINUTE"), F.lit(False))
    cells = cells.withColumn("opens", F.when(~goes_on, F.col("first_time")))
    return cells.withColumn("session_start", F.last("opens", ignorenulls=True).over(own)).drop("opens")


def user_sessions(feed: DataFrame, cells: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """One row per visit with its length, counts and distinct posts.

    ``cells`` comes from :func:`session_cells` with the same ``gap_minutes``.
    """
    visits = cells.groupBy("user_id", "session_start").agg(
        F.max("last_time").alias("session_end"), *[F.sum(c).cast("long").alias(c) for c in COUNTS]
    )
    seen = feed.select("user_id", _cell(gap_minutes), "post_id").distinct()
    posts = (
        seen.join(cells.select("user_id", "cell", "session_start"), ["user_id", "cell"])
        .groupBy("user_id", "session_start")
        .agg(F.count_distinct("post_id").alias("posts"))
    )
    length = (F.col("session_end") - F.col("session_start")).cast("interval second").cast("long")
    return visits.join(posts, ["user_id", "session_start"], "left").select(
        "user_id", "session_start", "session_end", length.alias("seconds"), "actions", "views", "likes",
        F.coalesce("posts", F.lit(0)).cast("long").alias("posts"), "messages",
    )
