"""Declared schemas of the input logs and of the tables the jobs write.

Logs are read with these schemas instead of inferring them, so a changed or
corrupt file fails loudly at the scan rather than silently changing types.
Event times carry no time zone (``TIMESTAMP_NTZ``), so day and bucket
boundaries do not depend on the session time zone.
"""

from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

FEED_SCHEMA = StructType(
    [
        StructField("user_id", LongType()),
        StructField("post_id", LongType()),
        StructField("action", StringType()),
        StructField("time", TimestampNTZType()),
        StructField("gender", IntegerType()),
        StructField("age", IntegerType()),
        StructField("os", StringType()),
        StructField("source", StringType()),
        StructField("exp_group", IntegerType()),
        StructField("received_at", TimestampNTZType()),
    ]
)

MESSAGE_SCHEMA = StructType(
    [
        StructField("user_id", LongType()),
        StructField("receiver_id", LongType()),
        StructField("time", TimestampNTZType()),
        StructField("gender", IntegerType()),
        StructField("age", IntegerType()),
        StructField("os", StringType()),
        StructField("source", StringType()),
        StructField("received_at", TimestampNTZType()),
    ]
)

EXPERIMENT_SCHEMA = StructType(
    [
        StructField("exp_id", LongType()),
        StructField("exp_name", StringType()),
        StructField("start_date", DateType()),
        StructField("end_date", DateType()),
        StructField("control_group", IntegerType()),
        StructField("treatment_group", IntegerType()),
        StructField("kind", StringType()),
        StructField("hypothesis", StringType()),
    ]
)

# The long per-day dimension table of the daily rollup.
ROLLUP_SCHEMA = StructType(
    [
        StructField("dimension", StringType()),
        StructField("dimension_value", StringType()),
        StructField("views", LongType()),
        StructField("likes", LongType()),
        StructField("messages_received", LongType()),
        StructField("messages_sent", LongType()),
        StructField("users_received", LongType()),
        StructField("users_sent", LongType()),
        StructField("event_date", DateType()),
    ]
)

# Per-user experiment units, the shared input of all experiment tests.
UNIT_SCHEMA = StructType(
    [
        StructField("exp_group", IntegerType()),
        StructField("user_id", LongType()),
        StructField("likes", LongType()),
        StructField("views", LongType()),
        StructField("ctr", DoubleType()),
        StructField("exp_id", LongType()),
    ]
)
