"""Loading the raw logs cleanly, profiling them and counting their faults."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedlab.operators import diagnostics as diag
from feedlab.operators import quality as q
from feedlab.plans import inputs
from feedlab.sources.schemas import FEED_SCHEMA, MESSAGE_SCHEMA
from feedlab.sources.tables import work_dir, write_partitions


def load_log(raw: DataFrame, reason, target: str, load_id: str = "all") -> None:
    """Add a slice of a raw log to the table at ``target``, good rows by event day and bad rows aside.

    A slice is what one load covers, such as the arrivals of one day; it may
    hold late rows of earlier days.  Rows are partitioned by ``load_id``,
    ``version``, ``status`` (``clean`` or ``quarantine``) and ``event_date``;
    bad rows add a ``reason``.  Loading a slice again writes a new version of
    it, which takes the place of the whole old one for readers, and changes no
    other slice.  A row with status ``loaded`` marks each version, so an empty
    one counts too.
    """
    tagged = raw.withColumn("reason", reason)
    good = F.col("reason").isNull()
    tagged = tagged.withColumn("status", F.when(good, "clean").otherwise("quarantine"))
    tagged = tagged.withColumn("event_date", F.to_date("time"))
    mark = raw.sparkSession.range(1).select(F.lit("loaded").alias("status"))
    tagged = tagged.unionByName(mark, allowMissingColumns=True)
    tagged = tagged.withColumns({"load_id": F.lit(load_id), "version": F.lit(time.time_ns())})
    # Rebalancing joins small days into few files and splits large ones.
    tagged = tagged.hint("rebalance", "status", "event_date")
    write_partitions(tagged, target, ("load_id", "version", "status", "event_date"), mode="append")


def read_loaded(spark: SparkSession, target: str, schema, status: str = "clean") -> DataFrame:
    """Rows of one status from the last version of each slice; quarantined rows keep ``reason``."""
    added = "reason string, load_id string, version long, status string, event_date date"
    full = StructType(list(schema.fields) + list(StructType.fromDDL(added).fields))
    rows = spark.read.schema(full).parquet(target)
    marks = rows.where("status = 'loaded'").groupBy("load_id").agg(F.max("version").alias("version"))
    rows = rows.where(F.col("status") == status).join(F.broadcast(marks), ["load_id", "version"])
    if status == "quarantine":
        return rows.select(*schema.fieldNames(), "reason")
    return rows.select(*schema.fieldNames())


def feed_actions_load(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Load the raw feed log; returns the stored good rows."""
    target = target or work_dir(spark, "feed_actions_load")
    load_log(inputs.feed(spark, data_dir), q.feed_reject_reason(), target)
    return read_loaded(spark, target, FEED_SCHEMA)


def message_actions_load(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Load the raw message log; returns the stored good rows."""
    target = target or work_dir(spark, "message_actions_load")
    load_log(inputs.messages(spark, data_dir), q.message_reject_reason(), target)
    return read_loaded(spark, target, MESSAGE_SCHEMA)


def raw_log_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Column profile of both raw logs."""
    parts = [
        diag.profile(inputs.feed(spark, data_dir)).select(F.lit("feed_actions").alias("table_name"), "*"),
        diag.profile(inputs.messages(spark, data_dir)).select(F.lit("message_actions").alias("table_name"), "*"),
    ]
    return parts[0].unionByName(parts[1])


def log_quality_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per log and event day, counts of repeats, missing attributes, malformed, late and early rows."""
    feed = q.log_quality(inputs.feed(spark, data_dir), "feed", q.feed_malformed())
    msgs = q.log_quality(inputs.messages(spark, data_dir), "messages", q.message_malformed())
    return feed.unionByName(msgs)
