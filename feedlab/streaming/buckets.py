"""Continuously maintained 15-minute metrics and their alerts.

The stream keeps no state of its own.  A micro-batch adds two kinds of rows to
tables partitioned by event day: its counts for each bucket it touched, and the
people it saw in a bucket for the first time.  Who was seen before is read from
the second table, for the touched buckets only.  So distinct counts stay exact
however late a row arrives, and nothing grows in memory or in the checkpoint.
Both tables are merged into few files as they grow (:mod:`feedlab.sources.batches`).
The buckets of the touched days are then summed up from the counts, so late
rows revise buckets already written.  Scoring reads the bucket table, which
holds one row per 15 minutes however large the logs grow, and rewrites the
scored rows from the earliest touched day on: with a causal band no earlier
verdict can change.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from feedlab.functions.columns import count_equal, date_lit
from feedlab.operators import monitoring as mon
from feedlab.sources.batches import BatchTable
from feedlab.sources.tables import write_partitions

INCREMENT_SCHEMA = StructType(
    [StructField("ts", TimestampNTZType()), StructField("feed_rows", LongType())]
    + [StructField(m, LongType()) for m in mon.METRICS]
    + [StructField("date", DateType())]
)

PEOPLE_SCHEMA = StructType(
    [
        StructField("ts", TimestampNTZType()),
        StructField("role", StringType()),
        StructField("id", LongType()),
        StructField("date", DateType()),
    ]
)

BUCKET_SCHEMA = StructType(
    [StructField("ts", TimestampNTZType())]
    + [StructField(m, LongType()) for m in mon.METRICS]
    + [StructField("date", DateType())]
)

SCORED_SCHEMA = StructType(
    [
        StructField("ts", TimestampNTZType()),
        StructField("metric", StringType()),
        StructField("value", DoubleType()),
        StructField("low", DoubleType()),
        StructField("up", DoubleType()),
        StructField("deviation", DoubleType()),
        StructField("alert", BooleanType()),
        StructField("date", DateType()),
    ]
)

PERSON = ["ts", "role", "id"]


def people_seen(rows: DataFrame) -> DataFrame:
    """Each person once for every bucket and role: ``feed``, ``sender`` or ``receiver``."""
    person = lambda role, id_col: F.struct(F.lit(role).alias("role"), F.col(id_col).alias("id"))
    people = F.when(F.col("log") == "feed", F.array(person("feed", "user_id"))).otherwise(
        F.array(person("sender", "user_id"), person("receiver", "receiver_id"))
    )
    return rows.select("ts", F.inline(people)).where(F.col("id").isNotNull()).distinct().withColumn("date", F.to_date("ts"))


def increments(changes: DataFrame) -> DataFrame:
    """What action rows (``role`` is null) and people new to their bucket add to its metrics."""
    role, message = F.col("role"), F.col("log") == "messages"
    return changes.groupBy("ts").agg(
        F.count_if(F.col("log") == "feed").alias("feed_rows"),
        F.count_if(role == "feed").alias("users_feed"),
        count_equal("action", "view").alias("views"),
        count_equal("action", "like").alias("likes"),
        F.count_if(role == "sender").alias("users_messages"),
        F.count_if(message).alias("messages"),
        F.count_if(role == "receiver").alias("recipients"),
        F.count_if(message & (F.col("source") == "organic")).alias("messages_organic"),
        F.count_if(message & (F.col("source") == "ads")).alias("messages_ads"),
        F.count_if(message & (F.col("os") == "iOS")).alias("messages_ios"),
        F.count_if(message & (F.col("os") == "Android")).alias("messages_android"),
    ).withColumn("date", F.to_date("ts"))


def summed(parts: DataFrame) -> DataFrame:
    """One row of increments per bucket."""
    return parts.groupBy("date", "ts").agg(*[F.sum(c).alias(c) for c in ("feed_rows", *mon.METRICS)])


def buckets_from_increments(parts: DataFrame) -> DataFrame:
    """The ten metrics of every bucket holding both a feed and a message row."""
    both = summed(parts).where((F.col("feed_rows") > 0) & (F.col("messages") > 0))
    return both.select("ts", *mon.METRICS, "date")


class BucketSink:
    """``foreachBatch`` sink for action rows that keeps the bucket table (and its alerts) current."""

    def __init__(self, target: str, score: bool = False, a: float = 4.0, n: int = 5):
        self.target = target
        self.score = score
        self.a = a
        self.n = n
        self.increments = BatchTable(f"{target}/increments", INCREMENT_SCHEMA, "date", summed, ["ts"])
        self.people = BatchTable(f"{target}/people", PEOPLE_SCHEMA, "date", lambda rows: rows, ["ts", "id"])

    @property
    def bucket_path(self) -> str:
        return f"{self.target}/buckets"

    @property
    def scored_path(self) -> str:
        return f"{self.target}/scored"

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = mon.with_bucket(batch).persist()
        try:
            touched = rows.groupBy(F.to_date("ts").alias("date")).agg(F.min("ts").alias("first"), F.max("ts").alias("last"))
            touched = touched.where("date is not null").collect()
            if not touched:
                return
            days = [r["date"] for r in touched]
            new = people_seen(rows).join(self._stored_people(spark, touched, batch_id), PERSON, "left_anti")
            self.people.add(new, batch_id)
            new = self.people.read_batch(spark, batch_id).drop("id")
            self.increments.add(increments(rows.unionByName(new, allowMissingColumns=True)), batch_id)
        finally:
            rows.unpersist()
        buckets = buckets_from_increments(self.increments.read(spark, days))
        write_partitions(buckets.coalesce(1), self.bucket_path, ("date",))
        if self.score:
            self._rescore(spark, min(days))

    def _stored_people(self, spark: SparkSession, touched: list, batch_id: int) -> DataFrame:
        """Who earlier batches saw in the touched stretch of each day."""
        stretch = lambda r: (F.col("date") == date_lit(r["date"])) & F.col("ts").between(F.lit(r["first"]), F.lit(r["last"]))
        stored = self.people.read(spark, [r["date"] for r in touched], before=batch_id)
        return stored.where(reduce(or_, map(stretch, touched))).select(PERSON)

    def _rescore(self, spark: SparkSession, since) -> None:
        buckets = spark.read.schema(BUCKET_SCHEMA).parquet(self.bucket_path)
        # A band looks back at the quartiles of two earlier rows, and these at n rows each.
        earlier = buckets.where(F.col("date") < date_lit(since)).orderBy(F.desc("ts")).limit(self.n + 2)
        needed = earlier.unionByName(buckets.where(F.col("date") >= date_lit(since)))
        scored = mon.score_series(mon.metric_series(needed), self.a, self.n)
        recent = scored.withColumn("date", F.to_date("ts")).where(F.col("date") >= date_lit(since))
        # A day has at most 96 rows a metric: one file each.
        write_partitions(recent.select(*SCORED_SCHEMA.fieldNames()).repartition("date"), self.scored_path, ("date",))


def start_buckets(actions: DataFrame, sink: BucketSink, available_now: bool = True, trigger_seconds: int = 60):
    """Start the bucket-maintaining query with its checkpoint under the target."""
    writer = actions.writeStream.foreachBatch(sink).option("checkpointLocation", f"{sink.target}/_checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=f"{trigger_seconds} seconds")
    return writer.start()


def read_buckets(spark: SparkSession, sink: BucketSink) -> DataFrame:
    """The maintained bucket table: ``ts`` and the ten metrics."""
    return spark.read.schema(BUCKET_SCHEMA).parquet(sink.bucket_path).select("ts", *mon.METRICS)


def read_alerts(spark: SparkSession, sink: BucketSink) -> DataFrame:
    """The alert rows of the scored history."""
    scored = spark.read.schema(SCORED_SCHEMA).parquet(sink.scored_path)
    return scored.where("alert").select("ts", "metric", "value", "low", "up", "deviation")
