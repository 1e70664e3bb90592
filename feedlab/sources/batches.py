"""A day-partitioned table that a stream adds to batch by batch, merged into few files as it grows.

Every micro-batch writes a run, the folder ``run=<first>-<last>`` with one batch
in it.  Whenever ``fan_in`` runs of one size are complete, they are merged into
a run of the next size.  A run counts once Spark has marked it complete, and
then stands in for all smaller ones within it.  So a merge that breaks off
changes nothing, a batch that is repeated after a crash overwrites itself, and
a day is read from a number of runs that grows with the logarithm of the
batches.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType


class BatchTable:
    """Rows of ``schema``, which has the partition column ``day`` last.

    ``combine`` turns rows into fewer with the same meaning.  It only puts rows
    together that agree in the day and in ``sort``, the columns that files are
    sorted by, so rows are dealt out once for both.  :meth:`read` gives rows that
    are combined within runs, :meth:`read_combined` also across them.
    """

    def __init__(
        self,
        path: str,
        schema: StructType,
        day: str,
        combine: Callable[[DataFrame], DataFrame],
        sort: Sequence[str],
        fan_in: int = 16,
    ):
        self.path, self.schema, self.day, self.combine, self.sort, self.fan_in = path, schema, day, combine, list(sort), fan_in
        self._replaced: list[tuple[int, str]] = []
        self._written: set[str] = set()

    def add(self, rows: DataFrame, batch_id: int) -> None:
        """Write the rows of a batch in place of any that an earlier try of it wrote."""
        self._merge_before(rows.sparkSession, batch_id)
        self._write(rows, batch_id, batch_id)

    def read(self, spark: SparkSession, days: Sequence | None = None, before: int | None = None) -> DataFrame:
        """All rows, or those of some ``days`` or of batches ``before`` one."""
        rows = self._read(spark, self._current(spark, before))
        return rows if days is None else rows.where(F.col(self.day).isin(list(days)))

    def read_combined(self, spark: SparkSession) -> DataFrame:
        """All rows, combined across runs; a single run is read as it is."""
        runs = self._current(spark)
        rows = self._read(spark, runs)
        return self.combine(rows) if len(runs) > 1 else rows

    def read_batch(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """The rows that one batch has just added."""
        return self._read(spark, [(batch_id, batch_id)])

    def _read(self, spark: SparkSession, runs: list[tuple[int, int]]) -> DataFrame:
        if not runs:
            return spark.createDataFrame([], self.schema)
        full = StructType([*self.schema.fields, StructField("run", StringType())])
        reader = spark.read.schema(full).option("basePath", self.path)
        return reader.parquet(*[self._folder(*run) for run in runs]).drop("run")

    def _folder(self, first: int, last: int) -> str:
        return f"{self.path}/run={first}-{last}"

    def _write(self, rows: DataFrame, first: int, last: int) -> None:
        folder = self._folder(first, last)
        # Each task gets a stretch of days, with all rows that belong together, and writes one file for each day.
        dealt = rows.select(self.schema.fieldNames()).repartitionByRange(self.day, *self.sort)
        ordered = self.combine(dealt).select(self.schema.fieldNames()).sortWithinPartitions(self.day, *self.sort)
        ordered.write.mode("overwrite").partitionBy(self.day).parquet(folder)
        self._written.add(folder)

    def _complete(self, spark: SparkSession) -> list[tuple[int, int]]:
        pattern = spark._jvm.org.apache.hadoop.fs.Path(f"{self.path}/run=*/_SUCCESS")
        found = pattern.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(pattern) or []
        names = [status.getPath().getParent().getName().removeprefix("run=") for status in found]
        return [tuple(map(int, name.split("-"))) for name in names]

    def _current(self, spark: SparkSession, before: int | None = None) -> list[tuple[int, int]]:
        """The largest complete runs, without those within them."""
        chosen: list[tuple[int, int]] = []
        for first, last in sorted(self._complete(spark), key=lambda run: (run[0], -run[1])):
            if (before is None or last < before) and (not chosen or first > chosen[-1][1]):
                chosen.append((first, last))
        return chosen

    def _merge_before(self, spark: SparkSession, batch_id: int) -> None:
        """Merge what the batches before this one, all committed by now, have completed."""
        size = self.fan_in
        while batch_id and batch_id % size == 0:
            first, last = batch_id - size, batch_id - 1
            parts = [run for run in self._current(spark, batch_id) if run[0] >= first]
            if len(parts) > 1:
                self._write(self._read(spark, parts), first, last)
                self._replaced += [(batch_id, self._folder(*run)) for run in parts]
            size *= self.fan_in
        self._remove_replaced(spark, batch_id)

    def _remove_replaced(self, spark: SparkSession, batch_id: int) -> None:
        """Remove merged runs once no reader should hold them; only those that this object wrote itself."""
        due = [folder for since, folder in self._replaced if since < batch_id - 1]
        self._replaced = [(since, folder) for since, folder in self._replaced if since >= batch_id - 1]
        for folder in self._written.intersection(due):
            path = spark._jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
            self._written.discard(folder)
