"""A compact log of distinct actions from both streams.

Clients send some actions twice, and copies differ only in when they arrived.
The stream keeps no memory of what it has seen.  Each micro-batch writes its
distinct rows to a day-partitioned table, which merges copies as it merges its
files; those still apart are merged when the table is read.  So a copy that
arrives months late changes nothing, and each day stays in few files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedlab.sources.batches import BatchTable


SORTED_BY = ["log", "time", "user_id"]


def first_arrivals(actions: DataFrame) -> DataFrame:
    """One row for all that agree in everything but their arrival, with the earliest one; nulls are equal."""
    # In the order of the stored files, so that one sort finds the copies and lays out the files.
    order = ["event_date", *SORTED_BY]
    same = order + [c for c in actions.columns if c not in (*order, "received_at")]
    arrival = F.row_number().over(Window.partitionBy(same).orderBy(F.asc_nulls_last("received_at")))
    return actions.withColumn("arrival", arrival).where("arrival = 1").drop("arrival")


def action_log(path: str, schema: StructType) -> BatchTable:
    return BatchTable(path, schema, "event_date", first_arrivals, SORTED_BY)


def start_distinct(actions: DataFrame, log: BatchTable, checkpoint: str, available_now: bool = True, trigger_seconds: int = 60):
    """Start the query that adds the distinct rows of each batch to ``log``."""

    writer = actions.writeStream.foreachBatch(log.add).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=f"{trigger_seconds} seconds")
    return writer.start()


def read_distinct(spark: SparkSession, log: BatchTable) -> DataFrame:
    """The distinct actions of all batches."""
    return log.read_combined(spark)
