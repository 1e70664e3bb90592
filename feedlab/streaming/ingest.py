"""Continuous clean ingestion of both logs into day-partitioned tables."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructField, StructType

from feedlab.operators.quality import feed_reject_reason, message_reject_reason

CLEAN = "clean"
QUARANTINE = "quarantine"

OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"


@contextmanager
def files_side_by_side(spark: SparkSession, limit: int = 64) -> Iterator[None]:
    """Let file sinks that run within write up to ``limit`` days at once from each task.

    Otherwise a task sorts all its rows by day first, in memory that grows with the
    input files.  Rows come in the order of their arrival, so a task meets few days;
    only those beyond ``limit`` are sorted.  A limit that the session has set holds.
    """
    if int(spark.conf.get(OPEN_FILES)) > 0:
        yield
        return
    spark.conf.set(OPEN_FILES, limit)
    try:
        yield
    finally:
        spark.conf.unset(OPEN_FILES)


def tag_reasons(actions: DataFrame) -> DataFrame:
    """Add ``reason`` (NULL for good rows) by the load rules of each log."""
    reason = F.when(F.col("log") == "feed", feed_reject_reason()).otherwise(message_reject_reason())
    return actions.withColumn("reason", reason)


def start_ingest(actions: DataFrame, target: str, available_now: bool = True, trigger_seconds: int = 60):
    """Start the ingest file sink; returns the streaming query (in a list).

    One query reads the source once and writes every row to
    ``target/actions``, partitioned by ``status`` (``clean`` or
    ``quarantine``) and, for clean rows, ``event_date``; quarantined rows
    carry their ``reason``.  The file
    sink records committed files in its metadata log, so a restart from the
    checkpoint neither loses nor duplicates rows, and readers see only
    committed files when they read ``target`` itself (see
    :func:`read_ingested`).
    """
    tagged = tag_reasons(actions)
    good = F.col("reason").isNull()
    # Quarantined rows are rare; they share one undated partition (their day
    # is still in ``time``) instead of adding a partition per day.
    tagged = tagged.withColumn("status", F.when(good, CLEAN).otherwise(QUARANTINE)).withColumn(
        "event_date", F.when(good, F.col("event_date"))
    )
    writer = (
        tagged.writeStream.format("parquet")
        .option("checkpointLocation", f"{target}/_checkpoint")
        .partitionBy("status", "event_date")
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=f"{trigger_seconds} seconds")
    return [writer.start(f"{target}/actions")]


def read_ingested(spark: SparkSession, target: str, schema: StructType, status: str = CLEAN) -> DataFrame:
    """The committed rows of one status; ``schema`` lists the data columns."""


    full = StructType(
        list(schema.fields)
        + [StructField("reason", StringType()), StructField("status", StringType()), StructField("event_date", DateType())]
    )
    rows = spark.read.schema(full).parquet(f"{target}/actions").where(F.col("status") == status)
    if status == QUARANTINE:
        return rows.drop("status").withColumn("event_date", F.to_date("time"))
    return rows.drop("status", "reason")
