"""Streaming jobs over a data folder, run until the available files are consumed.

The jobs read the ``feed_actions`` and ``message_actions`` tables of
``data_dir`` (or explicit ``feed_path`` / ``message_path`` landing folders)
as file streams.  By default they consume the files available now and
return the resulting table; with ``live=True`` they keep running on a
processing-time trigger of ``trigger_seconds`` until the query is stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructField, StructType

from feedlab.sources.readers import table_path
from feedlab.sources.schemas import FEED_SCHEMA, MESSAGE_SCHEMA
from feedlab.sources.tables import ensure_table, work_dir
from feedlab.streaming import buckets as bk
from feedlab.streaming import distinct, ingest
from feedlab.streaming.sources import ACTION_COLUMNS, log_streams, unified_actions

def _field(name: str) -> StructField:
    for schema in (FEED_SCHEMA, MESSAGE_SCHEMA):
        if name in schema.fieldNames():
            return schema[name]
    raise KeyError(name)


# Data columns of the ingested table: the log tag and the union of both logs' columns.
DATA_SCHEMA = StructType([StructField("log", StringType())] + [_field(c) for c, _ in ACTION_COLUMNS])


def _actions(spark: SparkSession, data_dir: str, feed_path=None, message_path=None, max_files_per_trigger=None) -> DataFrame:
    feed_path = feed_path or table_path(data_dir, "feed_actions")
    message_path = message_path or table_path(data_dir, "message_actions")
    feed, msgs = log_streams(spark, feed_path, message_path, max_files_per_trigger)
    return unified_actions(feed, msgs)


def _run(queries) -> None:
    for q in queries:
        q.awaitTermination()


def stream_actions_ingest(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    feed_path: str | None = None,
    message_path: str | None = None,
    max_files_per_trigger=None,
    live: bool = False,
    trigger_seconds: int = 60,
) -> DataFrame:
    """Ingest both logs as one stream into a table of clean (by day) and quarantined rows.

    Returns the clean rows; :func:`feedlab.streaming.ingest.read_ingested`
    with ``status="quarantine"`` gives the quarantined ones with their reason.
    """
    target = target or work_dir(spark, "stream_actions_ingest")
    actions = _actions(spark, data_dir, feed_path, message_path, max_files_per_trigger)
    with ingest.files_side_by_side(spark):
        _run(ingest.start_ingest(actions, target, available_now=not live, trigger_seconds=trigger_seconds))
    clean = ingest.read_ingested(spark, target, DATA_SCHEMA)
    return clean.select("log", "event_date", *[F.col(c) for c, _ in ACTION_COLUMNS])


def run_bucket_stream(
    spark: SparkSession,
    data_dir: str,
    target: str,
    score: bool,
    feed_path: str | None = None,
    message_path: str | None = None,
    max_files_per_trigger=None,
    live: bool = False,
    trigger_seconds: int = 60,
) -> bk.BucketSink:
    """Run the bucket stream (optionally scoring) on the available files, or live."""
    sink = bk.BucketSink(target, score=score)
    ensure_table(spark, sink.bucket_path, bk.BUCKET_SCHEMA, ("date",))
    if score:
        ensure_table(spark, sink.scored_path, bk.SCORED_SCHEMA, ("date",))
    actions = _actions(spark, data_dir, feed_path, message_path, max_files_per_trigger)
    _run([bk.start_buckets(actions, sink, available_now=not live, trigger_seconds=trigger_seconds)])
    return sink


def stream_metric_buckets(spark: SparkSession, data_dir: str, target: str | None = None, **kw) -> DataFrame:
    """Maintain the ten 15-minute metrics from both log streams; returns the bucket table."""
    target = target or work_dir(spark, "stream_metric_buckets")
    sink = run_bucket_stream(spark, data_dir, target, score=False, **kw)
    return bk.read_buckets(spark, sink)


def stream_metric_alerts(spark: SparkSession, data_dir: str, target: str | None = None, **kw) -> DataFrame:
    """Score streamed buckets against their causal band; returns the alert rows."""
    target = target or work_dir(spark, "stream_metric_alerts")
    sink = run_bucket_stream(spark, data_dir, target, score=True, **kw)
    return bk.read_alerts(spark, sink)


def stream_distinct_actions(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    feed_path: str | None = None,
    message_path: str | None = None,
    max_files_per_trigger=None,
    live: bool = False,
    trigger_seconds: int = 60,
) -> DataFrame:
    """Keep a log of distinct actions from both streams, however often and late their copies arrive."""
    target = target or work_dir(spark, "stream_distinct_actions")
    log = distinct.action_log(f"{target}/actions", StructType([*DATA_SCHEMA.fields, StructField("event_date", DateType())]))
    actions = _actions(spark, data_dir, feed_path, message_path, max_files_per_trigger)
    _run([distinct.start_distinct(actions, log, f"{target}/_checkpoint", available_now=not live, trigger_seconds=trigger_seconds)])
    return distinct.read_distinct(spark, log).select("log", "event_date", *[c for c, _ in ACTION_COLUMNS])
