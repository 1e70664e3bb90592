"""The breakdown of alerts against counts made by DuckDB from the same logs."""

from __future__ import annotations

import duckdb
import pytest

from feedlab.plans import monitoring_jobs as jobs


def test_breakdown_matches_plain_counts(spark, sf001):
    got = {tuple(r)[:4]: tuple(r)[4:] for r in jobs.alert_breakdown(spark, sf001).collect()}
    alerts = {(r.ts, r.metric): r.value for r in jobs.metric_alerts_backfill(spark, sf001).collect() if r.metric in ("views", "likes", "messages")}
    assert got and {key[:2] for key in got} <= set(alerts)
    series = sorted(r.ts for r in jobs.bucket_series(spark, sf001).select("ts").collect())
    con = duckdb.connect()
    expected = {}
    for log, column in (("feed_actions", "action"), ("message_actions", "'message'")):
        for dimension in ("gender", "os", "source", "user_id") + (("post_id",) if log == "feed_actions" else ()):
            counts: dict = {}
            for ts, action, value, n in con.execute(
                f"SELECT time_bucket(INTERVAL 15 MINUTE, time), {column}, CAST({dimension} AS VARCHAR), count(*)"
                f" FROM '{sf001}/{log}.parquet' GROUP BY ALL"
            ).fetchall():
                counts.setdefault((ts, f"{action}s"), {})[value] = n
            for ts, metric in alerts:
                if (metric == "messages") != (log == "message_actions"):
                    continue
                now, before = (counts.get((t, metric), {}) for t in (ts, series[series.index(ts) - 1]))
                assert sum(now.values()) == alerts[ts, metric]
                whole = sum(now.values()) - sum(before.values())
                for value in now.keys() | before.keys():
                    a, b = now.get(value, 0), before.get(value, 0)
                    expected[ts, metric, dimension, value] = (a, b, a - b, (a - b) / whole if whole else None)
    assert got.keys() == expected.keys()
    assert all(got[key] == pytest.approx(expected[key]) for key in got)
