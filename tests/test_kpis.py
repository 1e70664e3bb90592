"""KPI change, audience segments and new-user rules on hand-made rows."""

from __future__ import annotations

import datetime as dt

import pytest

from feedlab.operators import kpis
from feedlab.sources.schemas import FEED_SCHEMA, MESSAGE_SCHEMA


def long(spark, rows):
    return spark.createDataFrame(rows, "date DATE, metric STRING, value DOUBLE")


def test_change_uses_the_calendar_day_before(spark):
    d = dt.date(2025, 4, 1)
    rows = [(d, "dau", 10.0), (d + dt.timedelta(days=1), "dau", 12.0), (d + dt.timedelta(days=3), "dau", 6.0),
            (d, "likes", 0.0), (d + dt.timedelta(days=1), "likes", 5.0)]
    out = {(r["date"], r["metric"]): r for r in kpis.period_change(long(spark, rows)).collect()}
    second = out[(d + dt.timedelta(days=1), "dau")]
    assert second["previous_value"] == 10.0 and second["change"] == pytest.approx(0.2) and second["direction"] == "up"
    gap = out[(d + dt.timedelta(days=3), "dau")]
    assert gap["previous_value"] is None and gap["change"] is None and gap["direction"] == "flat"
    zero = out[(d + dt.timedelta(days=1), "likes")]
    assert zero["previous_value"] == 0.0 and zero["change"] is None


def feed_row(user, day, source="ads", os="iOS", gender=0):
    t = dt.datetime.combine(day, dt.time(12))
    return (user, 1, "view", t, gender, 30, os, source, 1, t)


def test_segments_may_overlap(spark):
    day = dt.date(2025, 4, 1)
    feed = spark.createDataFrame([feed_row(1, day, os="iOS"), feed_row(1, day, os="Android"), feed_row(2, day, os="ios")], FEED_SCHEMA)
    msgs = spark.createDataFrame([], MESSAGE_SCHEMA)
    r = kpis.active_users(feed, msgs).first()
    assert (r["users"], r["users_ios"], r["users_android"]) == (2, 1, 1)


def test_new_again_after_a_switch_or_a_long_absence(spark):
    d0 = dt.date(2025, 1, 1)
    rows = [
        feed_row(1, d0),
        feed_row(1, d0 + dt.timedelta(days=10), source="organic"),
        feed_row(2, d0),
        feed_row(2, d0 + dt.timedelta(days=119)),
        feed_row(3, d0),
        feed_row(3, d0 + dt.timedelta(days=120)),
    ]
    feed = spark.createDataFrame(rows, FEED_SCHEMA)
    msgs = spark.createDataFrame([], MESSAGE_SCHEMA)
    hist = {r["date"]: r for r in kpis.new_users_history(feed, msgs).collect()}
    assert hist[d0]["new_users"] == 3
    assert hist[d0 + dt.timedelta(days=10)]["new_users_organic"] == 1
    assert (d0 + dt.timedelta(days=119)) not in hist
    assert hist[d0 + dt.timedelta(days=120)]["new_users"] == 1
    # A report on as_of looks back 120 days from as_of - 1, so user 2's first
    # day falls out of its window and their day 119 counts as first seen.
    as_of = d0 + dt.timedelta(days=121)
    week = {r["date"]: r["new_users"] for r in kpis.new_users(kpis.first_seen(feed, msgs, as_of), as_of).collect()}
    assert week == {d0 + dt.timedelta(days=119): 1, d0 + dt.timedelta(days=120): 1}


def test_full_join_keeps_days_missing_a_part(spark):
    day = dt.date(2025, 4, 1)
    one = spark.createDataFrame([(day, 5)], "date DATE, users LONG")
    audience = one.selectExpr("date", *[f"users AS {c}" for c in kpis.AUDIENCE])
    new = spark.createDataFrame([], "date DATE, new_users LONG, new_users_ads LONG, new_users_organic LONG")
    feed = spark.createDataFrame([(day, 1, 2, 1, 3, 2, 50.0, 0.5)], "date DATE, posts LONG, views LONG, likes LONG, reactions LONG, dau LONG, ctr DOUBLE, likes_per_user DOUBLE")
    msg = spark.createDataFrame([], "date DATE, dau_messages LONG, messages LONG, recipients LONG, messages_per_user DOUBLE, recipients_per_user DOUBLE")
    assert kpis.kpi_table(audience, new, feed, msg, "inner").count() == 0
    r = kpis.kpi_table(audience, new, feed, msg, "full").first()
    assert r["new_users"] == 0 and r["messages"] == 0 and r["messages_per_user"] is None and r["ctr"] == 50.0
