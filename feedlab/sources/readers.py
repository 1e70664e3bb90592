"""Readers for the action logs and the experiment registry."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedlab.sources.schemas import EXPERIMENT_SCHEMA, FEED_SCHEMA, MESSAGE_SCHEMA


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` in a folder of ``<name>.parquet`` tables."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(
    spark: SparkSession,
    path: str | None,
    schema: StructType,
    fmt: str = "parquet",
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Read ``path`` in format ``fmt`` with a declared schema (no inference).

    Any source Spark supports works, for example ``fmt="orc"`` or
    ``fmt="csv"`` with ``options={"header": "true"}``.  Sources without a
    path, such as ``fmt="jdbc"`` with ``url`` and ``dbtable`` options, take
    ``path=None`` and are conformed to the schema instead, since they bring
    their own.  Columns come in schema order so that downstream code sees
    one fixed layout.
    """
    if path is None:
        reader = spark.read.format(fmt)
        if options:
            reader = reader.options(**options)
        return conform(reader.load(), schema)
    reader = spark.read.format(fmt).schema(schema)
    if options:
        reader = reader.options(**options)
    return reader.load(path).select(*schema.fieldNames())


def conform(df: DataFrame, schema: StructType, renames: dict[str, str] | None = None) -> DataFrame:
    """Rename columns, drop extra ones and cast the rest to ``schema``.

    A column the schema lists but ``df`` lacks becomes NULL of its type, so
    frames from older writers still line up.  Casts follow the session's
    ANSI setting: a value that does not fit fails rather than turning NULL.
    """
    if renames:
        df = df.withColumnsRenamed(renames)
    present = set(df.columns)
    return df.select(
        *[
            (F.col(f.name) if f.name in present else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in schema.fields
        ]
    )


def read_feed(spark: SparkSession, path: str, fmt: str = "parquet", options=None) -> DataFrame:
    """The raw feed log: one row per view or like of a post."""
    return read_table(spark, path, FEED_SCHEMA, fmt, options)


def read_messages(spark: SparkSession, path: str, fmt: str = "parquet", options=None) -> DataFrame:
    """The raw messenger log: one row per message sent."""
    return read_table(spark, path, MESSAGE_SCHEMA, fmt, options)


def read_experiments(spark: SparkSession, path: str, fmt: str = "parquet", options=None) -> DataFrame:
    """The registry of experiment comparisons (one row per comparison)."""
    return read_table(spark, path, EXPERIMENT_SCHEMA, fmt, options)
