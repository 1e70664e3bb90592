"""Near-duplicate embeddings by iterative quantisation and multi-index Hamming tables.

Rotations are learned on a sample so that the signs of the rotated vectors
make balanced binary codes.  The codes are cut into short substrings, one for
each table, and vectors that share a substring in some table are compared with
their original components.  There are enough tables for two vectors just at
the threshold to meet in one with a chance of 99%; closer ones meet more
surely.  Codes are made from centred vectors, between which angles are wider
when all vectors lean one way, so the chance is taken from the sample.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlab.llm.components import connected_components
from feedlab.plans.inputs import materialize

MISS_CHANCE = 0.01
MAX_TABLES = 128
"""With more tables than this, substrings are shortened instead: buckets grow, and as many links are found."""
BLOCK_VECTORS = 1024
"""Vectors of one bucket that are compared with as many others in one task."""


class Codes(NamedTuple):
    """Learned directions: the signs of a centred vector along them are its code."""

    centre: np.ndarray
    directions: np.ndarray
    bits: int
    tables: int


def near_duplicate_vectors(
    vectors: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    min_cosine: float = 0.95,
    sample_vectors: int = 10_000,
) -> DataFrame:
    """One row per row of ``vectors``: ``vec_id, n_links, component_id, kept``.

    Vectors are linked when their cosine, in double precision, is at least
    ``min_cosine``.  ``n_links`` counts the vectors linked directly,
    ``component_id`` is the smallest id that links lead to, and ``kept`` marks
    that vector.  A vector that is null, zero, of another length than most, or
    has a null or non-finite component is linked with nothing.  Ids are taken
    to be unique; rows without an id are linked with nothing and kept.  The
    codes are learned on about ``sample_vectors`` vectors and cover all.
    """
    all_rows = vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).cast("array<double>").alias("vector"))
    finite = ~F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == math.inf))
    usable = all_rows.where("vec_id is not null and vector is not null").where(finite & F.exists("vector", lambda x: x != 0))
    length = usable.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    everyone = all_rows.select("vec_id")
    if length is None:
        return everyone.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    usable = usable.where(F.size("vector") == length["n"])
    part = sample_vectors / length["count"]
    sample = usable.where(F.pmod(F.xxhash64("vec_id"), F.lit(1_000_000)) < int(min(1.0, part) * 1_000_000))
    rows = sample.select("vector").toArrow()["vector"].combine_chunks()
    codes = learn_codes(rows.flatten().to_numpy().reshape(len(rows), length["n"]), length["count"], min_cosine)

    coded = materialize(usable.mapInArrow(lambda batches: _encode(batches, codes), "vec_id long, vector array<double>, code array<int>"))
    spots = coded.select("vec_id", F.posexplode("code").alias("tab", "part"))
    full = spots.groupBy("tab", "part").agg(F.ceil(F.count("*") / BLOCK_VECTORS).cast("int").alias("n_blocks"), F.count("*").alias("n"))
    own = F.pmod(F.xxhash64("vec_id"), "n_blocks").cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1))
    places = spots.join(full.where("n > 1").drop("n"), ["tab", "part"]).withColumn("own", own).withColumn("other", other)
    places = places.select("vec_id", "tab", "part", "own", F.least("own", "other").alias("a"), F.greatest("own", "other").alias("b"))
    # Many small buckets share a task call; a call gets some thousand vectors at any corpus size.
    usual_blocks = 1 + (length["count"] >> codes.bits) // BLOCK_VECTORS
    n_calls = max(1, length["count"] * codes.tables * usual_blocks // (4 * BLOCK_VECTORS))
    found = materialize(
        places.join(coded, "vec_id")
        .groupBy(F.pmod(F.xxhash64("tab", "part", "a", "b"), F.lit(n_calls)))
        .applyInArrow(lambda table: _compare(table, min_cosine), "vec_id long, n_links long, to long")
    )
    counts = found.groupBy("vec_id").agg(F.sum("n_links").alias("n_links"))
    components = connected_components(found, "vec_id", "to").withColumnRenamed("node", "vec_id")
    component = F.coalesce("component", "vec_id")
    return everyone.join(counts, "vec_id", "left").join(components, "vec_id", "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept"),
    )


def learn_codes(sample: np.ndarray, n_vectors: int, min_cosine: float, rounds: int = 30, seed: int = 0) -> Codes:
    """Fit as many rotations as the tables need bits.

    A substring has about as many bits as it takes to number all vectors, so
    that buckets stay small as the data grow, or fewer if that would take more
    than ``MAX_TABLES`` tables.  Equal vectors of the sample count once.
    """
    unit = np.unique(_unit(sample), axis=0)
    centre = unit.mean(axis=0) if len(unit) else np.zeros(sample.shape[1])
    unit = unit - centre
    bits = int(np.clip(round(math.log2(max(n_vectors, 2))), 8, 30))
    agree = _agreement(np.linalg.norm(unit, axis=1), min_cosine)
    while not (tables := _tables_needed(agree**bits)):
        bits -= 1
    random = np.random.default_rng(seed)
    directions = []
    for _ in range(max(1, math.ceil(bits * tables / unit.shape[1]))):
        rotation = np.linalg.qr(random.normal(size=(unit.shape[1],) * 2))[0]
        for _ in range(rounds):  # the codes nearest to the rotated vectors, then the rotation nearest to the codes
            left, _, right = np.linalg.svd(np.where(unit @ rotation >= 0, 1.0, -1.0).T @ unit)
            rotation = (left @ right).T
        directions.append(rotation)
    return Codes(centre, np.concatenate(directions, axis=1)[:, : bits * tables], bits, tables)


def _agreement(lengths: np.ndarray, min_cosine: float) -> np.ndarray:
    """Chance that a bit is equal for two vectors at the threshold, by their length after centring.

    Centring leaves their distance as it was, so shorter ones have a wider angle.
    """
    half = math.sqrt((1 - min_cosine) / 2)
    return 1 - 2 * np.arcsin(half / np.maximum(lengths, half)) / math.pi


def _tables_needed(meet: np.ndarray) -> int | None:
    """Tables with which a mean of ``MISS_CHANCE`` is missed, given the chances to meet in one; None if too many."""
    for tables in range(1, MAX_TABLES + 1):
        if not len(meet) or ((1 - meet) ** tables).mean() <= MISS_CHANCE:
            return tables
    return None


def _unit(vectors: np.ndarray) -> np.ndarray:
    """Vectors of length 1, scaled in two steps as squares of huge or tiny numbers leave the range of doubles."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True, initial=0)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _encode(batches: Iterator[pa.RecordBatch], codes: Codes) -> Iterator[pa.RecordBatch]:
    weight = 1 << np.arange(codes.bits)
    for batch in batches:
        vectors = batch.column("vector").flatten().to_numpy().reshape(batch.num_rows, -1)
        unit = _unit(vectors)
        signs = (unit - codes.centre) @ codes.directions >= 0
        parts = (signs.reshape(batch.num_rows, codes.tables, codes.bits) @ weight).astype(np.int32)
        lists = lambda values, width: pa.ListArray.from_arrays(
            pa.array(np.arange(batch.num_rows + 1, dtype=np.int32) * width), pa.array(values.ravel())
        )
        yield pa.RecordBatch.from_arrays(
            [batch.column("vec_id"), lists(unit, unit.shape[1]), lists(parts, codes.tables)], ["vec_id", "vector", "code"]
        )


def _compare(table: pa.Table, min_cosine: float) -> pa.Table:
    """Links within each bucket, or between two blocks of a large one."""
    columns = [table[name].to_numpy() for name in ("vec_id", "own", "b", "a", "part", "tab")]
    order = np.lexsort(columns)
    ids, own, b, a, part, tab = (column[order] for column in columns)
    matrix = lambda name: table[name].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)[order]
    vectors, codes = matrix("vector"), matrix("code")
    change = (tab[1:] != tab[:-1]) | (part[1:] != part[:-1]) | (a[1:] != a[:-1]) | (b[1:] != b[:-1])
    bounds = np.concatenate(([0], np.flatnonzero(change) + 1, [len(ids)]))
    found = []
    for low, high in zip(bounds[:-1], bounds[1:]):
        linked = vectors[low:high] @ vectors[low:high].T >= min_cosine
        np.fill_diagonal(linked, False)
        if a[low] != b[low]:
            linked &= own[low:high, None] != own[None, low:high]
        some = np.flatnonzero(linked.any(axis=1))
        if len(some):
            found.append(_summed(ids[low + some], linked[np.ix_(some, some)], codes[low + some, : tab[low]]))
    columns = [np.concatenate(c) for c in zip(*found)] or [np.empty(0, np.int64)] * 3
    return pa.table(columns, names=["vec_id", "n_links", "to"])


def _summed(ids: np.ndarray, linked: np.ndarray, earlier: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each vector its links not seen in an earlier table, and the smallest vector that links lead to."""
    to = np.arange(len(ids))
    while True:
        nearer = np.minimum(to, np.where(linked, to[None], len(ids)).min(axis=1))
        if (nearer == to).all():
            break
        to = nearer
    for column in earlier.T:
        linked = linked & (column[:, None] != column[None])
    return ids, linked.sum(axis=1).astype(np.int64), ids[to]
