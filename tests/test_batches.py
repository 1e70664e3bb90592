"""Tables that grow batch by batch stay whole and in few files, also after a crash."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedlab.sources.batches import BatchTable

SCHEMA = StructType().add("ts", "integer").add("n", "long").add("day", "date")


def table(path, fan_in=3):
    total = lambda rows: rows.groupBy("day", "ts").agg(F.sum("n").alias("n"))
    return BatchTable(str(path), SCHEMA, "day", total, ["ts"], fan_in)


def rows(spark, batch_id):
    """Made-up counts: one for the batch's own day, and one that comes late for the first day."""
    day = f"DATE'2025-01-01' + {batch_id // 4}"
    return spark.sql(f"SELECT {batch_id} AS ts, 1L AS n, {day} AS day UNION ALL SELECT -1, 10L, DATE'2025-01-01'")


def totals(df):
    return {(r["day"], r["ts"]): r["n"] for r in df.groupBy("day", "ts").agg(F.sum("n").alias("n")).collect()}


def test_many_batches_in_few_files(spark, tmp_path):
    log = table(tmp_path)
    for i in range(19):
        log.add(rows(spark, i), i)
    got = log.read(spark)
    assert len(totals(got)) == 20 and sum(totals(got).values()) == 19 * 11
    runs = {file.split("/run=")[1].split("/")[0] for file in got.inputFiles()}
    assert runs == {"0-8", "9-17", "18-18"}
    assert not list(tmp_path.glob("run=0-0")), "merged runs are removed two batches later"
    assert sum(totals(log.read(spark, before=9)).values()) == 9 * 11


@pytest.mark.parametrize("seed", range(2))
def test_crashes_lose_and_repeat_nothing(spark, tmp_path, seed):
    rng, batch_id = random.Random(seed), 0
    log = table(tmp_path)
    while batch_id < 11:
        log.add(rows(spark, batch_id), batch_id)
        if rng.random() < 0.4:
            # A crash before the stream noted the batch, in the midst of a merge: a new process does both again.
            log = table(tmp_path)
            for marker in tmp_path.glob(f"run=*-{batch_id - 1}/_SUCCESS"):
                if marker.parent.name != f"run={batch_id - 1}-{batch_id - 1}":
                    marker.unlink()
        else:
            batch_id += 1
    assert sum(totals(log.read(spark)).values()) == 11 * 11
    assert log.read(spark, days=["2025-01-02"]).count() == 4


def test_a_single_run_is_combined_when_written(spark, tmp_path):
    """So reading it moves no rows; those of several runs are combined when read."""
    log, copies = table(tmp_path), rows(spark, 0).unionByName(rows(spark, 0))
    log.add(copies, 0)
    got = log.read_combined(spark)
    assert got.count() == 2 and sum(totals(got).values()) == 22
    assert "Exchange" not in got._jdf.queryExecution().executedPlan().toString()
    log.add(copies, 1)
    got = log.read_combined(spark)
    assert got.count() == 2 and sum(totals(got).values()) == 44
