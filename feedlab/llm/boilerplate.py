"""Removal of boilerplate: lines that stand on many different sites.

The spread of every line is estimated first: each task sketches the sites it
has seen a line on (HyperLogLog), and Spark merges the sketches by line.  Only
for lines whose estimate is close to the threshold are the distinct sites
counted exactly.  One occurrence of each such line stays, the first by
document id, so the corpus loses repetitions and no content.

A single line can make up a third of all lines.  The most frequent ones are
therefore looked up by broadcast, and only the others are joined by a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlab.llm.words import alphabet, in_slices, text_bytes, words
from feedlab.plans.inputs import materialize

SKETCH_BITS = 10
"""Base-2 logarithm of a sketch's size; its estimates are off by about 3%."""
MARGIN = 0.15
"""Estimates this close to the threshold, as a part of it, are counted exactly."""
FREQUENT = 1000
"""Lines that are looked up by broadcast.  Any other line makes up less than a thousandth of all."""


def remove_boilerplate(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    site_col: str = "source",
    min_sites: int = 10,
    count_col: str = "n_removed_lines",
) -> DataFrame:
    """All rows and columns of ``docs`` with boilerplate lines cut from the text.

    A line is boilerplate when it stands, letter for letter, on at least
    ``min_sites`` different sites.  Lines of white space alone never are, and
    all rows without a site are one site.  ``count_col`` is added with the
    number of lines cut, or replaced if the table has it.  Equal rows lose the
    same lines.  Null and empty texts stay as they are.
    """
    packed = docs.select(
        F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"),
        F.col(id_col).cast("long").alias("id"),
        F.col(text_col).cast("string").alias("text"),
        F.coalesce(F.col(site_col).cast("string"), F.lit("")).alias("site"),
    ).withColumn("row_key", F.xxhash64("id", "text"))
    lines = packed.select("id", "row_key", "site", "text").mapInArrow(
        _line_keys, "id long, row_key long, site string, lines array<struct<at:int,line:long>>"
    )
    lines = materialize(lines).select("id", "row_key", "site", F.inline("lines"))
    first = materialize(boilerplate_lines(lines, min_sites))
    place = F.struct("id", "row_key", "at")
    cuts = (
        _look_up(lines, first)
        .where(place != F.col("first"))
        .groupBy("row_key")
        .agg(F.collect_set("at").alias("cut"))  # at most the lines of one text
    )
    old = F.split("text", "\n")
    left = F.array_except(F.sequence(F.lit(0), F.size(old) - 1), "cut")
    new = F.array_join(F.transform(left, lambda i: F.element_at("old", i + 1)), "\n")
    cut = packed.join(cuts, "row_key", "left").withColumn("old", F.when(F.col("cut").isNotNull(), old))
    text = F.when(F.col("cut").isNull(), F.col("text")).otherwise(new)
    columns = [text.alias(c) if c == text_col else F.col(f"row.`{c}`") for c in docs.columns if c != count_col]
    return cut.select(*columns, F.coalesce(F.size("cut"), F.lit(0)).alias(count_col))


def boilerplate_lines(lines: DataFrame, min_sites: int) -> DataFrame:
    """``line, n, first`` of the lines on at least ``min_sites`` sites: their number and the place of the one to keep."""
    spread = lines.groupBy("line").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("site", F.lit(SKETCH_BITS))).alias("sites"),
        F.count("*").alias("n"),
        F.min(F.struct("id", "row_key", "at")).alias("first"),
    )
    spread = materialize(spread.where(F.col("sites") >= min_sites * (1 - MARGIN)))
    near = spread.where(F.col("sites") <= min_sites * (1 + MARGIN))
    exact = (
        _look_up(lines.select("line", "site"), near.select("line", "n"))
        .select("line", "site")
        .distinct()
        .groupBy("line")
        .agg(F.count("*").alias("sites"))
        .where(F.col("sites") >= min_sites)
    )
    sure = spread.where(F.col("sites") > min_sites * (1 + MARGIN))
    return sure.unionByName(near.join(exact, "line", "left_semi")).select("line", "n", "first")


def _look_up(lines: DataFrame, wanted: DataFrame) -> DataFrame:
    """``lines`` joined with the ``wanted`` ones, which hold their number ``n`` and occur once each."""
    frequent = materialize(wanted.orderBy(F.desc("n"), "line").limit(FREQUENT))
    known = F.broadcast(frequent.select("line"))
    others = lines.join(known, "line", "left_anti").join(wanted.join(known, "line", "left_anti"), "line")
    return lines.join(F.broadcast(frequent), "line").unionByName(others)


def _line_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number and hash of each line with more than white space."""
    for batch in in_slices(batches):
        data, bounds = text_bytes(batch.column("text"))
        found = words(batch.column("text"), alphabet(b"\n"))
        ink = np.concatenate(([0], np.cumsum(alphabet(b" \t\r\x0b\x0c\n").is_word[data])))
        breaks = np.concatenate(([0], np.cumsum(data == ord("\n"))))
        full = ink[found.stop] > ink[found.start]
        at = breaks[found.start] - breaks[bounds[:-1]][found.text]
        kept = np.concatenate(([0], np.cumsum(full)))[found.bounds].astype(np.int32)
        pairs = pa.StructArray.from_arrays(
            [pa.array(at[full].astype(np.int32)), pa.array(found.key[full].view(np.int64))], ["at", "line"]
        )
        columns = [batch.column(c) for c in ("id", "row_key", "site")]
        yield pa.RecordBatch.from_arrays(
            [*columns, pa.ListArray.from_arrays(pa.array(kept), pairs)], ["id", "row_key", "site", "lines"]
        )
