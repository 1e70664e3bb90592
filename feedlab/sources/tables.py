"""Writers for day-partitioned tables and the job working folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def shared_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, registered with the context.

    The folder comes from ``spark.checkpoint.dir`` (or the context's
    checkpoint directory), which a cluster points at shared storage.  Only a
    local-mode session without one gets a private temporary folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(root)
        return root
    existing = sc.getCheckpointDir()
    if existing:
        return existing
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    root = tempfile.mkdtemp(prefix="feedlab-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir()


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for the tables of one job run, under :func:`shared_root`."""
    return f"{shared_root(spark).rstrip('/')}/feedlab/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the checkpoint folder and cut its lineage.

    Used for tables that several aggregations of one job read, such as the
    experiment unit table: it is computed once, and a lost executor costs a
    re-read instead of a re-scan of the raw logs.
    """
    spark = df.sparkSession
    shared_root(spark)
    return df.checkpoint(eager=True)


def ensure_table(
    spark: SparkSession,
    path: str,
    schema: StructType,
    partition_cols: tuple[str, ...] = ("event_date",),
    fmt: str = "parquet",
) -> None:
    """Create an empty partitioned table at ``path`` if none exists.

    Appending an empty frame creates the folder and leaves an existing table
    untouched, on any file system.
    """
    empty = spark.createDataFrame([], schema)
    empty.write.mode("append").format(fmt).partitionBy(*partition_cols).save(path)


def write_partitions(
    df: DataFrame,
    path: str,
    partition_cols: tuple[str, ...] = ("event_date",),
    mode: str = "replace",
    fmt: str = "parquet",
    cluster_by: tuple[str, ...] | None = None,
) -> None:
    """Write ``df`` into a table partitioned by ``partition_cols``.

    ``mode="replace"`` overwrites exactly the partitions present in ``df``
    (dynamic partition overwrite) and leaves all other partitions untouched,
    so re-running a day or a range never duplicates it.  ``mode="append"``
    adds rows, as a plain insert would.

    ``cluster_by`` range-partitions the rows by the partition columns and
    these extra columns first, so each task writes a contiguous run of
    partitions: the table gets about one file per partition and task
    boundary instead of one per partition and task, and a large partition
    still splits over several tasks by the extra columns.
    """
    if cluster_by is not None:
        df = df.repartitionByRange(*partition_cols, *cluster_by)
    writer = df.write.format(fmt).partitionBy(*partition_cols)
    if mode == "replace":
        writer = writer.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    elif mode == "append":
        writer = writer.mode("append")
    else:
        raise ValueError(f"unknown write mode {mode!r}")
    writer.save(path)
