"""Near-duplicate documents by circulant MinHash and exact Jaccard similarity.

1. Every document becomes a set of hashed word shingles.  Documents with equal
   sets form a class, and only its smallest document goes on.
2. Two permutations give all MinHash coordinates: the first scrambles the
   shingles once, the second is used again and again, shifted around its ring.
   Coordinates are joined into bands; documents that share a band are candidates.
3. Candidates that hang together form a group.  Groups are compared on their
   full sets in blocks of bounded size, and only real links come out.
4. Linked documents form a component, named after its smallest document.

A group of thousands of near copies costs about as many comparisons as it has
documents, since a document already linked to another's component is not
compared with it again.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlab.llm.components import connected_components
from feedlab.llm.marks import mark, marked
from feedlab.llm.words import SPACES, alphabet, in_slices, mix, windows, words
from feedlab.plans.inputs import materialize

BAND_ROWS = 5
MISS_CHANCE = 1e-5
"""Chance that two documents just at the threshold share no band."""
BLOCK_DOCS = 512
"""Documents of a group that are compared in one task."""
_SLICE = 1 << 15


def near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 5,
    percent: int = 80,
) -> DataFrame:
    """One row per document: ``doc_id, n_shingles, component_id, kept``.

    Words are runs of non-space characters with A-Z lower-cased.  Two documents
    are linked when their distinct shingles have a Jaccard similarity of at
    least ``percent`` / 100.  A text of fewer words than a shingle is one
    shingle; a null text or one without words has none and is linked with
    nothing.  ``kept`` marks the smallest id of each component.  Rows that
    share an id count as one document, linked by any of its texts; rows without
    an id are kept.  Other columns of ``docs`` are not read.
    """
    bands = math.ceil(math.log(MISS_CHANCE) / math.log(1 - (percent / 100) ** BAND_ROWS))
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    signed = materialize(
        texts.mapInArrow(
            lambda batches: _signatures(batches, shingle_words, bands),
            "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>",
        )
    )
    classes = materialize(
        signed.where("n_shingles > 0 and doc_id is not null")
        .groupBy("set_a", "set_b", "bands")
        .agg(F.min("doc_id").alias("first"))
    )
    groups = materialize(_candidate_groups(classes))
    key = F.xxhash64("doc_id").alias("key")
    candidates = mark(groups.select(key), groups.count())
    sets = texts.select("doc_id", "text", key).mapInArrow(
        lambda batches: _shingle_sets(batches, shingle_words, candidates), "doc_id long, shingles array<long>"
    )
    sets = materialize(sets.join(groups, "doc_id"))
    components = connected_components(_links(sets, percent))
    named = classes.join(components, classes["first"] == components["node"], "left").select(
        "set_a", "set_b", F.coalesce("component", "first").alias("component_id")
    )
    component = F.coalesce("component_id", "doc_id")
    return signed.join(named, ["set_a", "set_b"], "left").select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"),
    )


def _shingles(column: pa.Array, size: int) -> list[np.ndarray]:
    """The distinct shingles of each text, sorted."""
    found = words(column, alphabet(SPACES, fold_case=True))
    key, whole = windows(found, size)
    out = []
    for low, high in zip(found.bounds[:-1], found.bounds[1:]):
        if high - low >= size:
            out.append(np.unique(key[low:high][whole[low:high]]))
        else:
            out.append(_one_shingle(found.key[low:high]))
    return out


def _one_shingle(keys: np.ndarray) -> np.ndarray:
    """The single shingle of a text of few words; none if it has no words."""
    shingle = np.zeros(min(1, len(keys)), np.uint64)
    for key in keys:
        shingle = mix(shingle * np.uint64(3) + key)
    return shingle


def _signatures(batches: Iterator[pa.RecordBatch], size: int, bands: int) -> Iterator[pa.RecordBatch]:
    for batch in in_slices(batches):
        sets = _shingles(batch.column("text"), size)
        length = np.array([len(s) for s in sets], np.int64)
        full = np.flatnonzero(length)
        sums = np.zeros((2, len(sets)), np.uint64)
        keys = np.zeros((len(full), bands), np.uint64)
        start = np.concatenate(([0], np.cumsum(length[full])))
        low = 0
        while low < len(full):  # so many sets at a time that their shingles stay in the cache
            high = max(low + 1, int(np.searchsorted(start, start[low] + _SLICE, "right")) - 1)
            flat = np.concatenate([sets[i] for i in full[low:high]])
            at = start[low:high] - start[low]
            sums[0, full[low:high]] = np.add.reduceat(flat, at)
            sums[1, full[low:high]] = np.add.reduceat(mix(flat), at)
            keys[low:high] = _band_keys(flat, at, bands)
            low = high
        offsets = np.zeros(len(sets) + 1, np.int32)
        np.cumsum((length > 0) * bands, out=offsets[1:])
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("doc_id"),
                pa.array(length),
                pa.array(sums[0].view(np.int64)),
                pa.array(sums[1].view(np.int64)),
                pa.ListArray.from_arrays(pa.array(offsets), pa.array(keys.ravel().view(np.int64))),
            ],
            ["doc_id", "n_shingles", "set_a", "set_b", "bands"],
        )


def _band_keys(flat: np.ndarray, at: np.ndarray, bands: int) -> np.ndarray:
    """Band keys of several sets that lie one after another in ``flat``, starting at ``at``."""
    first = (mix(flat ^ np.uint64(0x5851F42D4C957F2D)) >> np.uint64(32)).astype(np.uint32)
    keys = np.empty((len(at), bands), np.uint64)
    for band in range(bands):
        key = np.full(len(at), band, np.uint64)
        for row in range(BAND_ROWS):
            shift = np.uint32((band * BAND_ROWS + row) * 0x9E3779B1 & 0xFFFFFFFF)
            key = mix(key * np.uint64(3) + np.minimum.reduceat(_second_permutation(first + shift), at))
        keys[:, band] = key
    return keys


def _second_permutation(x: np.ndarray) -> np.ndarray:
    """A one-to-one scrambling of 32-bit integers; ``x`` is overwritten."""
    x ^= x >> np.uint32(16)
    x *= np.uint32(0x85EBCA6B)
    x ^= x >> np.uint32(13)
    x *= np.uint32(0xC2B2AE35)
    x ^= x >> np.uint32(16)
    return x


def _candidate_groups(classes: DataFrame) -> DataFrame:
    """Classes that share bands, directly or through others: ``doc_id, grp, n_blocks, block``."""
    banded = classes.select(F.col("first").alias("doc_id"), F.explode("bands").alias("band"))
    heads = banded.groupBy("band").agg(F.min("doc_id").alias("head"), F.count("*").alias("n")).where("n > 1")
    pairs = banded.join(heads, "band").select("head", "doc_id")
    members = connected_components(pairs, "head", "doc_id")
    members = members.unionByName(members.select(F.col("component").alias("node"), "component").distinct())
    sizes = members.groupBy("component").agg(F.ceil(F.count("*") / BLOCK_DOCS).cast("int").alias("n_blocks"))
    return members.join(sizes, "component").select(
        F.col("node").alias("doc_id"),
        F.col("component").alias("grp"),
        "n_blocks",
        F.pmod(F.xxhash64("node"), "n_blocks").cast("int").alias("block"),
    )


def _shingle_sets(batches: Iterator[pa.RecordBatch], size: int, candidates: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Shingles of documents with a candidate; only these are shuffled."""
    some = (batch.filter(pa.array(marked(candidates, batch.column("key").to_numpy()))) for batch in batches)
    for batch in in_slices(some):
        sets = _shingles(batch.column("text"), size)
        lists = pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64()))
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), lists], ["doc_id", "shingles"])


def _links(sets: DataFrame, percent: int) -> DataFrame:
    """Links that join up all documents of a group which similar pairs connect.

    Each block is compared within itself and with the group's first document.
    That settles the groups of one block and most near copies.  In larger
    groups, the documents not yet connected with the first one are then
    compared with all other blocks.
    """
    compare = lambda table: _compare(table, percent)
    schema = "a long, b long"
    shared = ["grp", "block", "other", "doc_id", "asks", "shingles"]
    within = sets.select("grp", "block", F.col("block").alias("other"), "doc_id", F.lit(True).alias("asks"), "shingles")
    first = sets.where("n_blocks > 1 and doc_id = grp").withColumnRenamed("block", "own")
    guests = first.withColumn("block", F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1))).where("block != own")
    guests = guests.select("grp", "block", F.col("block").alias("other"), "doc_id", F.lit(True).alias("asks"), "shingles")
    links = materialize(within.unionByName(guests).groupBy("grp", "block", "other").applyInArrow(compare, schema))

    large = sets.where("n_blocks > 1")
    if large.isEmpty():
        return links
    settled = connected_components(links).select(F.col("node").alias("doc_id"), F.col("component").alias("grp"))
    asking = large.where("doc_id != grp").join(settled, ["doc_id", "grp"], "left_anti")
    asking = asking.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1))).where("block != other")
    asked = asking.select("grp", "block", "other").distinct()
    answering = large.withColumnRenamed("block", "other").join(asked, ["grp", "other"])
    across = (
        asking.withColumn("asks", F.lit(True)).select(shared).unionByName(answering.withColumn("asks", F.lit(False)).select(shared))
    )
    return links.unionByName(across.groupBy("grp", "block", "other").applyInArrow(compare, schema))


def _compare(table: pa.Table, percent: int) -> pa.Table:
    """Links between the documents that ask and all others, but for those already connected."""
    table = table.sort_by("doc_id")
    doc, asks = table["doc_id"].to_numpy(), table["asks"].to_numpy()
    lists = table["shingles"].combine_chunks()
    start = lists.offsets.to_numpy()[:-1] - lists.offsets[0].as_py()
    _, code = np.unique(lists.flatten().to_numpy(), return_inverse=True)
    size = lists.value_lengths().to_numpy().astype(np.int64)
    marked = np.zeros(len(code), np.uint8)
    label = np.arange(len(doc))
    a, b = [], []
    for i in np.flatnonzero(asks):
        other = (label != label[i]) & (100 * np.minimum(size, size[i]) >= percent * np.maximum(size, size[i]))
        other[:i] &= ~asks[:i]
        if not other.any():
            continue
        own = code[start[i] : start[i] + size[i]]
        marked[own] = 1
        common = np.add.reduceat(marked[code], start, dtype=np.int64)
        marked[own] = 0
        linked = np.flatnonzero(other & (100 * common >= percent * (size + size[i] - common)))
        if len(linked):
            a.append(np.full(len(linked), doc[i]))
            b.append(doc[linked])
            label[np.isin(label, label[linked])] = label[i]
    join = lambda parts: np.concatenate(parts) if parts else np.empty(0, np.int64)
    return pa.table({"a": join(a), "b": join(b)})
