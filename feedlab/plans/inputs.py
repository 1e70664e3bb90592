"""Loading the standard tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedlab.sources.readers import read_experiments, read_feed, read_messages, table_path
from feedlab.sources.tables import materialize

__all__ = ["experiments", "feed", "materialize", "messages"]


def feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_feed(spark, table_path(data_dir, "feed_actions"))


def messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_messages(spark, table_path(data_dir, "message_actions"))


def experiments(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_experiments(spark, table_path(data_dir, "experiments"))
