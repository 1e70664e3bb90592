"""Streaming readers of the action logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedlab.sources.schemas import FEED_SCHEMA, MESSAGE_SCHEMA

# Columns of the unified action stream, absent ones as NULL.
ACTION_COLUMNS = (
    ("user_id", "bigint"),
    ("post_id", "bigint"),
    ("receiver_id", "bigint"),
    ("action", "string"),
    ("time", "timestamp_ntz"),
    ("gender", "int"),
    ("age", "int"),
    ("os", "string"),
    ("source", "string"),
    ("exp_group", "int"),
    ("received_at", "timestamp_ntz"),
)


def read_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    file_filter: str | None = None,
    max_files_per_trigger: int | None = None,
    fmt: str = "parquet",
) -> DataFrame:
    """A file stream over ``folder`` with a declared schema.

    ``file_filter`` is a glob on file names (for example ``part-*.parquet``);
    files are picked up in the order they land, ``max_files_per_trigger`` at
    a time.
    """
    reader = spark.readStream.format(fmt).schema(schema)
    if file_filter:
        reader = reader.option("pathGlobFilter", file_filter)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.load(folder)


def unified_actions(feed: DataFrame, msgs: DataFrame) -> DataFrame:
    """Both logs as one stream with a ``log`` tag and ``event_date``."""

    def shape(df: DataFrame, tag: str) -> DataFrame:
        cols = [
            (F.col(c) if c in df.columns else F.lit(None)).cast(t).alias(c) for c, t in ACTION_COLUMNS
        ]
        return df.select(F.lit(tag).alias("log"), F.to_date("time").alias("event_date"), *cols)

    return shape(feed, "feed").unionByName(shape(msgs, "messages"))


def stream_location(spark: SparkSession, path: str, schema: StructType, fmt: str = "parquet") -> tuple[str, str | None]:
    """(folder, file filter) that streams the table at ``path``.

    A table is either a folder of files, streamed as it is, or a single
    file, streamed from its parent folder restricted to that file name (a
    file stream source needs a folder).  The files are listed once, through
    the batch reader, when the stream is set up.
    """
    files = spark.read.format(fmt).schema(schema).load(path).inputFiles()
    name = path.rstrip("/").rsplit("/", 1)[-1]
    if len(files) == 1 and files[0].rstrip("/").rsplit("/", 1)[-1] == name:
        return path.rstrip("/").rsplit("/", 1)[0] or "/", name
    return path, None


def log_streams(spark: SparkSession, feed_path: str, message_path: str, max_files_per_trigger=None):
    """(feed stream, message stream) over the two log tables or landing folders."""
    streams = []
    for path, schema in ((feed_path, FEED_SCHEMA), (message_path, MESSAGE_SCHEMA)):
        folder, files = stream_location(spark, path, schema)
        streams.append(read_stream(spark, folder, schema, files, max_files_per_trigger))
    return streams[0], streams[1]
