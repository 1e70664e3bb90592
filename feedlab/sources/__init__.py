"""Schemas, readers and writers for the action logs and derived tables."""

from feedlab.sources.schemas import (
    EXPERIMENT_SCHEMA,
    FEED_SCHEMA,
    MESSAGE_SCHEMA,
    ROLLUP_SCHEMA,
)
from feedlab.sources.readers import (
    conform,
    read_experiments,
    read_feed,
    read_messages,
    read_table,
    table_path,
)
from feedlab.sources.tables import ensure_table, shared_root, work_dir, write_partitions

__all__ = [
    "EXPERIMENT_SCHEMA",
    "FEED_SCHEMA",
    "MESSAGE_SCHEMA",
    "ROLLUP_SCHEMA",
    "conform",
    "ensure_table",
    "read_experiments",
    "read_feed",
    "read_messages",
    "read_table",
    "table_path",
    "shared_root",
    "work_dir",
    "write_partitions",
]
