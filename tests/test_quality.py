"""Load rules and fault counts on made-up rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from feedlab.operators import quality as q
from feedlab.plans import quality_jobs
from feedlab.sources.schemas import FEED_SCHEMA, MESSAGE_SCHEMA

T = dt.datetime(2025, 4, 14, 10, 0)


def feed_rows(spark):
    # Made-up rows with the faults a collector produces.
    rows = [
        (1, 10, "view", T, 0, 20, "iOS", "ads", 1, T),
        (1, 10, "view", T, 0, 20, "iOS", "ads", 1, T),
        (2, 11, "View", T, 1, 30, "ios", "organic", 2, T + dt.timedelta(hours=2)),
        (3, None, "like", T, None, None, None, None, None, T - dt.timedelta(minutes=5)),
        (4, None, "LIKE", T, 0, 25, "Android", "ads", 0, T),
        (5, 12, None, T, 0, 25, "Android", "ads", 0, T),
        (6, 13, "like ", T, 0, 25, "Android", "ads", 0, T),
    ]
    return spark.createDataFrame(rows, FEED_SCHEMA)


def test_feed_rules_and_precedence(spark):
    good, bad = q.split_rows(feed_rows(spark), q.feed_reject_reason())
    assert good.count() == 2
    reasons = {r["user_id"]: r["reason"] for r in bad.collect()}
    assert reasons == {2: "bad_action", 3: "missing_key", 4: "missing_key", 5: "bad_action", 6: "bad_action"}


def test_message_rules(spark):
    rows = [(1, 2, T, 0, 20, "iOS", "ads", T), (1, None, T, 0, 20, "iOS", "ads", T), (3, 3, T, None, None, None, None, T)]
    good, bad = q.split_rows(spark.createDataFrame(rows, MESSAGE_SCHEMA), q.message_reject_reason())
    assert good.count() == 2 and [r["reason"] for r in bad.collect()] == ["missing_receiver"]


def test_quality_counts(spark):
    out = q.log_quality(feed_rows(spark), "feed", q.feed_malformed()).first()
    assert (out["rows"], out["repeated_rows"], out["missing_attributes"], out["malformed"], out["late_rows"], out["early_rows"]) == (7, 1, 1, 4, 1, 1)


def test_load_keeps_every_row_once(spark, sf001, tmp_path):
    target = str(tmp_path / "load")
    clean = quality_jobs.feed_actions_load(spark, sf001, target=target).count()
    bad = quality_jobs.read_loaded(spark, target, FEED_SCHEMA, "quarantine")
    raw = spark.read.parquet(f"{sf001}/feed_actions.parquet")
    assert clean + bad.count() == raw.count()
    assert bad.where(F.col("reason").isNull()).count() == 0
    # A rerun replaces the same partitions.
    quality_jobs.feed_actions_load(spark, sf001, target=target)
    assert quality_jobs.read_loaded(spark, target, FEED_SCHEMA).count() == clean
    stored = spark.read.parquet(target)
    assert set(stored.columns) == set(FEED_SCHEMA.fieldNames()) | {"reason", "load_id", "version", "status", "event_date"}
    assert stored.where("status = 'clean' AND event_date IS NULL").count() == 0


def test_late_rows_add_to_their_day_and_a_corrected_slice_replaces_itself(spark, tmp_path):
    target = str(tmp_path / "slices")
    rows, reason = feed_rows(spark), q.feed_reject_reason()

    def stored():
        return [quality_jobs.read_loaded(spark, target, FEED_SCHEMA, s).count() for s in ("clean", "quarantine")]

    quality_jobs.load_log(rows, reason, target, "day1")
    quality_jobs.load_log(rows, reason, target, "day2")  # late rows of the same event day
    assert stored() == [4, 10]
    quality_jobs.load_log(rows, reason, target, "day1")
    assert stored() == [4, 10]
    quality_jobs.load_log(rows.where("user_id = 1"), reason, target, "day1")  # its bad rows were corrected away
    assert stored() == [4, 5]
    quality_jobs.load_log(rows.limit(0), reason, target, "day1")
    assert stored() == [2, 5]
