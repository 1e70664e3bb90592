"""Rolling IQR band and alerts on a hand-made series."""

from __future__ import annotations

import datetime as dt

import pytest

from feedlab.operators import monitoring as mon

SERIES = [10, 12, 11, 13, 12, 11, 14, 12, 13]
T0 = dt.datetime(2025, 1, 1)


def long(spark, values):
    rows = [(T0 + dt.timedelta(minutes=15 * i), "views", float(v)) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "ts TIMESTAMP_NTZ, metric STRING, value DOUBLE")


@pytest.mark.parametrize(
    "x,both,lower,deviation",
    [(40, True, False, 2.076923), (2, True, True, 0.846154), (13, False, False, 0.0)],
)
def test_last_bucket_verdicts(spark, x, both, lower, deviation):
    s = long(spark, SERIES + [x])
    last = mon.latest(mon.score_series(s), 1).first()
    assert last["q25"] == pytest.approx(12.0) and last["q75"] == pytest.approx(13.0)
    assert last["low"] == pytest.approx(6.333333, abs=1e-6)
    assert last["up"] == pytest.approx(18.333333, abs=1e-6)
    assert last["alert"] is both
    assert last["deviation"] == pytest.approx(deviation, abs=1e-6)
    assert (mon.last_bucket_alerts(s, sides="lower").count() == 1) is lower


def test_short_series_never_alerts(spark):
    scored = mon.score_series(long(spark, [1, 100, 1, 100, 1])).collect()
    assert all(r["alert"] is False and r["low"] is None for r in scored)


def test_bucket_floor_and_window():
    assert mon.bucket_floor("2025-05-01 14:37:00") == dt.datetime(2025, 5, 1, 14, 30)
    assert mon.bucket_floor("2025-05-01 14:30:00") == dt.datetime(2025, 5, 1, 14, 30)
    assert mon.monitoring_window("2025-05-01 14:37:00") == (dt.datetime(2025, 4, 30), dt.datetime(2025, 5, 1, 14, 30))


def test_boundary_row_starts_a_bucket(spark):
    rows = [(1, "view", dt.datetime(2025, 1, 1, 0, 15, 0)), (2, "like", dt.datetime(2025, 1, 1, 0, 14, 59))]
    df = spark.createDataFrame(rows, "user_id LONG, action STRING, time TIMESTAMP_NTZ")
    got = {r["ts"]: (r["views"], r["likes"]) for r in mon.feed_buckets(df).collect()}
    assert got == {dt.datetime(2025, 1, 1, 0, 15): (1, 0), dt.datetime(2025, 1, 1, 0, 0): (0, 1)}
