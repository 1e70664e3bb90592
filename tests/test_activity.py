"""The daily dimension rollup on a hand-made day, and its table loads."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from feedlab.operators import activity as act
from feedlab.sources.schemas import FEED_SCHEMA, MESSAGE_SCHEMA

DAY = dt.datetime(2025, 4, 14, 10, 0)


def logs(spark):
    def f(user, action, gender, age=20, os="iOS"):
        return (user, 100, action, DAY, gender, age, os, "ads", 1, DAY)

    feed = spark.createDataFrame(
        [f(1, "view", 0), f(1, "view", 0), f(1, "like", 0), f(2, "view", 1), f(4, "view", 0)], FEED_SCHEMA
    )

    def m(sender, receiver):
        return (sender, receiver, DAY, 0, 30, "Android", "organic", DAY)

    msgs = spark.createDataFrame([m(1, 2), m(1, 2), m(1, 3), m(3, 1)], MESSAGE_SCHEMA)
    return feed, msgs


def test_rollup_by_gender_hand_worked(spark):
    feed, msgs = logs(spark)
    out = act.daily_rollup(feed, msgs, "2025-04-14", "2025-04-14").where("dimension = 'gender'")
    got = {r["dimension_value"]: tuple(r[c] for c in act.MEASURES) for r in out.collect()}
    # Received messages of user 2 are lost (they sent nothing) and user 3 has no feed rows.
    assert got == {"0": (3, 1, 1, 3, 1, 2), "1": (1, 0, 0, 0, 0, 0)}


def test_full_join_keeps_recipients(spark):
    feed, msgs = logs(spark)
    out = act.daily_rollup(feed, msgs, "2025-04-14", "2025-04-14", received="all").where("dimension = 'gender'")
    got = {r["dimension_value"]: r["messages_received"] for r in out.collect()}
    assert got == {"0": 1, "1": 2}


def test_keep_unknown_totals_agree_across_dimensions(spark):
    feed, msgs = logs(spark)
    feed = feed.unionByName(
        spark.createDataFrame([(5, 100, "view", DAY, None, None, None, "ads", 1, DAY)], FEED_SCHEMA)
    )
    out = act.daily_rollup(feed, msgs, "2025-04-14", "2025-04-14", keep_unknown=True)
    totals = out.groupBy("dimension").agg(*[F.sum(c).alias(c) for c in act.MEASURES]).collect()
    assert len({tuple(r[c] for c in act.MEASURES) for r in totals}) == 1
    assert out.where(F.col("dimension_value").isNull()).count() == 3


def test_repeated_attribute_rows_double_count_messages(spark):
    feed, msgs = logs(spark)
    feed = feed.unionByName(
        spark.createDataFrame([(1, 100, "view", DAY, 0, 20, "Android", "ads", 1, DAY)], FEED_SCHEMA)
    )
    out = act.daily_rollup(feed, msgs, "2025-04-14", "2025-04-14").where("dimension = 'os'")
    sent = {r["dimension_value"]: r["messages_sent"] for r in out.collect()}
    assert sent == {"iOS": 3, "Android": 3}


def test_rerun_never_duplicates_a_day(spark, sf001, tmp_path):
    from feedlab.plans import activity_jobs as jobs

    target = str(tmp_path / "rollup")
    once = jobs.daily_dimension_rollup(spark, sf001, "2025-04-15", target=target).count()
    jobs.daily_dimension_rollup(spark, sf001, "2025-04-15", target=target)
    jobs.daily_dimension_rollup(spark, sf001, "2025-04-16", target=target)
    table = jobs.read_rollup(spark, target)
    assert table.where("event_date = DATE'2025-04-14'").count() == once
    assert table.select("event_date").distinct().count() == 2
