"""Hard negatives for contrastive training: rows of another label that score nearly as high as a positive.

Every anchor is scored against every row, by the inner product of components
turned into integers.  Anchors and rows meet in blocks of bounded size.  Within
a block the products are Kronecker-packed: the components of several rows are
made non-negative and laid side by side, as fields of one wide integer.  One
multiplication by a component of the anchor then serves all of them, and no
field runs over into the next.  The wide integers are held in doubles, which
are exact below 2**53 and are multiplied fastest.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlab.plans.inputs import materialize

ROWS = 8192
ANCHORS = 16384
"""Rows and anchors that meet in one task."""
EXACT_BITS = 53
_SCORES = 1 << 22


def hard_negatives(
    vectors: DataFrame,
    anchors: Column,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
    n_positives: int = 5,
    n_negatives: int = 3,
    percent: tuple[int, int] = (50, 95),
    scale: int = 256,
) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    ``anchors`` is a condition on ``vectors`` that marks the anchors.  A score
    is the inner product of two vectors whose components ``x`` became
    ``floor(scale * x)``; higher ones come first, then smaller ids.  The
    positives of an anchor are its first ``n_positives`` other rows of the same
    label.  The negatives of a positive are the first ``n_negatives`` rows of
    other labels whose score lies within ``percent`` of the positive's score.

    Rows take no part if their id, label or vector is null or a component is
    null or not finite.  Rows that share an id count as one, the one with the
    smallest label, then vector.  Vectors are compared with those of the same
    length.  Scores are 64-bit integers and wrap around beyond that range.
    """
    number = F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale))
    finite = ~F.exists(vector_col, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == math.inf))
    rows = materialize(
        vectors.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & F.col(vector_col).isNotNull() & finite)
        .groupBy(F.col(id_col).cast("long").alias("vec_id"))
        .agg(F.min(F.struct(F.col(label_col).cast("string").alias("label"), number.alias("vector"), anchors.alias("asks"))).alias("row"))
        .select("vec_id", "row.*", F.size("row.vector").alias("length"))
    )
    asking = rows.where("asks")
    score_order = [F.desc("score"), "other_id"]

    none = F.lit(None).cast("array<struct<other_id:bigint,score:bigint>>")
    near = _meet(asking.withColumn("positives", none), rows, ["length", "label"]).applyInArrow(
        lambda table: _positives(table, n_positives), "anchor_id long, other_id long, score long"
    )
    first = F.row_number().over(Window.partitionBy("anchor_id").orderBy(*score_order))
    positives = near.withColumn("rank", first).where(F.col("rank") <= n_positives)
    positives = positives.groupBy("anchor_id").agg(F.sort_array(F.collect_list(F.struct("other_id", "score"))).alias("positives"))

    # An anchor whose positives all score below zero has no score between two parts of theirs.
    asking = materialize(asking.join(positives.withColumnRenamed("anchor_id", "vec_id"), "vec_id"))
    hard = _meet(asking, rows, ["length"]).applyInArrow(
        lambda table: _negatives(table, n_negatives, percent),
        "anchor_id long, positive_id long, positive_score long, other_id long, score long",
    )
    rank = F.row_number().over(Window.partitionBy("anchor_id", "positive_id").orderBy(*score_order))
    return (
        hard.withColumn("rank", rank.cast("int"))
        .where(F.col("rank") <= n_negatives)
        .select("anchor_id", "positive_id", "rank", F.col("other_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
    )


def _meet(asking: DataFrame, rows: DataFrame, keys: list[str]):
    """Groups in which each block of anchors meets each block of rows with equal ``keys``."""
    blocks = lambda df, size, name: df.groupBy(keys).agg(F.ceil(F.count("*") / size).cast("int").alias(name))
    sizes = blocks(rows, ROWS, "n_rows").join(blocks(asking, ANCHORS, "n_anchors"), keys)
    place = lambda n: F.pmod(F.xxhash64("vec_id"), n).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    columns = [*keys, "row_block", "anchor_block", "vec_id", "label", "vector", "asks", "positives"]
    keys = list(dict.fromkeys(keys))
    asking = asking.withColumn("asks", F.lit(True)).join(sizes, keys)
    asking = asking.withColumn("anchor_block", place("n_anchors")).withColumn("row_block", every("n_rows"))
    rows = rows.withColumn("asks", F.lit(False)).withColumn("positives", F.lit(None)).join(sizes, keys)
    rows = rows.withColumn("row_block", place("n_rows")).withColumn("anchor_block", every("n_anchors"))
    columns = list(dict.fromkeys(columns))
    return asking.select(columns).unionByName(rows.select(columns)).groupBy(*keys, "row_block", "anchor_block")


def inner_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The inner products of all rows of ``a`` with all rows of ``b``, as exact 64-bit integers."""
    low_a, low_b = a.min(initial=0), b.min(initial=0)
    x, y = a - low_a, b - low_b
    most = np.linalg.norm(x.astype(float), axis=1).max(initial=1) * np.linalg.norm(y.astype(float), axis=1).max(initial=1)
    width = int(most).bit_length() + 1
    if width > EXACT_BITS:
        product = _in_two_parts(x, y) if x.max() >= y.max() else _in_two_parts(y, x).T
    else:
        n_fields = EXACT_BITS // width
        n = -(-len(y) // n_fields)
        packed = np.zeros((n, y.shape[1]))
        for field in range(n_fields):
            part = y[field * n : (field + 1) * n]
            packed[: len(part)] += part * 2.0 ** (width * field)
        wide = (x.astype(float) @ packed.T).astype(np.int64)
        fields = [(wide >> (width * field)) & ((1 << width) - 1) for field in range(n_fields)]
        product = np.concatenate(fields, axis=1)[:, : len(y)]
    return product + (low_b * a.sum(axis=1))[:, None] + (low_a * y.sum(axis=1))[None]


def _in_two_parts(large: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Products of numbers too large for a field, from their upper and lower halves."""
    half = int(large.max()).bit_length() // 2
    return (inner_products(large >> half, other) << half) + inner_products(large & ((1 << half) - 1), other)


def _scored(table: pa.Table):
    """Some anchors at a time: their rows in the table, the rows by id, and the scores."""
    table = table.sort_by("vec_id")
    vectors = table["vector"].combine_chunks()
    matrix = vectors.flatten().to_numpy().reshape(len(vectors), len(vectors[0]) if len(vectors) else 0)
    asks = table["asks"].to_numpy()
    rows, anchors = np.flatnonzero(~asks), np.flatnonzero(asks)
    step = max(1, _SCORES // max(1, len(rows)))
    for low in range(0, len(anchors), step):
        part = anchors[low : low + step]
        yield table, part, rows, inner_products(matrix[part], matrix[rows])


def _ordered(scores: np.ndarray, kept: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchor, row and score of each kept pair, by anchor, then falling score, then row."""
    anchor, row = np.nonzero(kept)
    score = scores[anchor, row]
    order = np.lexsort((row, -score, anchor))
    return anchor[order], row[order], score[order]


def _first(anchor: np.ndarray, allowed: np.ndarray, n: int) -> np.ndarray:
    """Places of the first ``n`` allowed pairs of each anchor; the pairs of an anchor lie together."""
    places = np.flatnonzero(allowed)
    _, start, count = np.unique(anchor[places], return_index=True, return_counts=True)
    return places[np.arange(len(places)) - np.repeat(start, count) < n]


def _table(parts: list[tuple], names: list[str]) -> pa.Table:
    columns = [np.concatenate(c) for c in zip(*parts)] or [np.empty(0, np.int64)] * len(names)
    return pa.table(columns, names=names)


def _positives(table: pa.Table, n: int) -> pa.Table:
    found = []
    for table, anchors, rows, scores in _scored(table):
        ids = table["vec_id"].to_numpy()
        kept = ids[anchors][:, None] != ids[rows][None]
        if len(rows) > n + 1:  # one more, as the anchor itself can be among them
            kept &= scores >= np.partition(scores, len(rows) - n - 1, axis=1)[:, [len(rows) - n - 1]]
        anchor, row, score = _ordered(scores, kept)
        best = _first(anchor, np.ones(len(anchor), bool), n)
        found.append((ids[anchors][anchor[best]], ids[rows][row[best]], score[best]))
    return _table(found, ["anchor_id", "other_id", "score"])


def _negatives(table: pa.Table, n: int, percent: tuple[int, int]) -> pa.Table:
    found = []
    for table, anchors, rows, scores in _scored(table):
        ids = table["vec_id"].to_numpy()
        label = table["label"].combine_chunks().dictionary_encode().indices.to_numpy()
        lists = table["positives"].combine_chunks().take(pa.array(anchors))
        size, flat = lists.value_lengths().to_numpy(), lists.flatten()
        positive, target = flat.field("other_id").to_numpy(), flat.field("score").to_numpy()
        start = np.cumsum(size) - size
        least = np.minimum.reduceat(target, start)
        kept = (label[anchors][:, None] != label[rows][None]) & (100 * scores >= percent[0] * np.maximum(least, 0)[:, None])
        anchor, row, score = _ordered(scores, kept)
        for slot in range(size.max()):
            mine = np.minimum(slot, size - 1) + start
            goal = target[mine][anchor]
            fits = (percent[0] * goal <= 100 * score) & (100 * score <= percent[1] * goal) & (slot < size)[anchor]
            best = _first(anchor, fits, n)
            who = anchor[best]
            found.append((ids[anchors][who], positive[mine][who], goal[best], ids[rows][row[best]], score[best]))
    return _table(found, ["anchor_id", "positive_id", "positive_score", "other_id", "score"])
