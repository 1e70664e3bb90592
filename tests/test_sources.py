"""Declared-schema reading, conforming, stacking and partition-replacing writes."""

from __future__ import annotations

import datetime as dt

import pytest

from feedlab.operators.kpis import stack_tables
from feedlab.sources import FEED_SCHEMA, conform, ensure_table, read_feed, write_partitions
from feedlab.sources.schemas import ROLLUP_SCHEMA


def test_read_with_declared_schema_from_csv(spark, tmp_path):
    path = tmp_path / "feed.csv"
    # Made-up rows for the test, in the column order of the feed log.
    path.write_text(
        "user_id,post_id,action,time,gender,age,os,source,exp_group,received_at\n"
        "1,10,view,2025-04-14 10:00:00,0,25,iOS,ads,1,2025-04-14 10:00:05\n"
        "2,11,like,2025-04-14 11:00:00,,,Android,organic,,2025-04-14 11:00:01\n"
    )
    df = read_feed(spark, str(path), fmt="csv", options={"header": "true", "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss"})
    assert df.schema == FEED_SCHEMA
    rows = df.orderBy("user_id").collect()
    assert rows[0]["time"] == dt.datetime(2025, 4, 14, 10, 0) and rows[1]["gender"] is None


def test_conform_renames_casts_and_fills(spark):
    df = spark.createDataFrame([(1, "3", "x")], "uid INT, post STRING, junk STRING")
    out = conform(df, FEED_SCHEMA, {"uid": "user_id", "post": "post_id"})
    assert out.schema == FEED_SCHEMA
    r = out.first()
    assert r["user_id"] == 1 and r["post_id"] == 3 and r["action"] is None


def test_stack_tables_keeps_duplicates(spark):
    a = spark.createDataFrame([(1, "x")], "k INT, v STRING")
    b = spark.createDataFrame([(1,)], "k INT")
    out = stack_tables([a, a, b]).collect()
    assert len(out) == 3 and sorted(r["v"] or "" for r in out) == ["", "x", "x"]


def test_replace_mode_overwrites_only_present_days(spark, tmp_path):
    target = str(tmp_path / "t")
    ensure_table(spark, target, ROLLUP_SCHEMA)

    def day(d):
        return spark.createDataFrame([("os", "iOS", 1, 1, 1, 1, 1, 1, d)], ROLLUP_SCHEMA)

    write_partitions(day(dt.date(2025, 4, 1)), target)
    write_partitions(day(dt.date(2025, 4, 2)), target)
    write_partitions(day(dt.date(2025, 4, 1)), target)
    stored = spark.read.schema(ROLLUP_SCHEMA).parquet(target)
    assert stored.count() == 2
    write_partitions(day(dt.date(2025, 4, 1)), target, mode="append")
    assert spark.read.schema(ROLLUP_SCHEMA).parquet(target).count() == 3
    with pytest.raises(ValueError):
        write_partitions(day(dt.date(2025, 4, 1)), target, mode="merge")
