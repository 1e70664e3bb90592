"""Packing documents into training sequences of a fixed length.

Documents go into bins by best fit: the largest first, each into the fullest
bin that still holds it.  A bin also remembers which sources and which groups
of duplicates it has, as bitmaps.  If the tightest bin has a conflict, the
search goes on to the next tightest one, until one is compatible or a new bin
is opened.
"""

from __future__ import annotations

from bisect import bisect_left, insort

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GROUP_DOCS = 4096
"""Documents packed together.  Bins are as full as with far larger groups, and a group fits any task."""


def pack_documents(
    docs: DataFrame,
    n_tokens: Column,
    cluster: Column,
    capacity: int = 4096,
    max_per_source: int = 8,
    id_col: str = "doc_id",
    source_col: str = "source",
) -> DataFrame:
    """One row per piece: ``bin_id, doc_id, piece, first_token, n_tokens``.

    A document longer than ``capacity`` fills whole bins with its first pieces,
    and its rest is packed like a document.  No bin holds two documents of the
    same ``cluster``, nor more than ``max_per_source`` of one source.  Nulls
    in ``cluster`` never conflict; rows without a source are of one source.  A
    document without tokens has one piece and no bin.  Every row of ``docs``
    is packed, repeated ones too.
    """
    rows = docs.select(
        F.col(id_col).cast("long").alias("doc_id"),
        n_tokens.cast("long").alias("n_tokens"),
        F.coalesce(F.col(source_col).cast("string"), F.lit("")).alias("source"),
        cluster.cast("string").alias("cluster"),
    )
    n_groups = max(1, -(-docs.count() // GROUP_DOCS))
    # The token count spreads rows that share an id or have none.
    group = F.pmod(F.xxhash64("doc_id", "n_tokens"), F.lit(n_groups)).alias("grp")
    return rows.select("*", group).groupBy("grp").applyInArrow(
        lambda table: _pack(table, capacity, max_per_source),
        "bin_id long, doc_id long, piece int, first_token long, n_tokens long",
    )


def best_fit(items: list[tuple[int, int, int]], capacity: int, max_per_source: int) -> list[int]:
    """Bin of each ``(size, source bit, cluster bit)``; sizes come in falling order."""
    open_bins: list[tuple[int, int]] = []  # room left and number, tightest first
    sources: list[list[int]] = []  # of each bin: bitmaps of the sources seen once or more, twice or more, ...
    clusters: list[int] = []
    chosen = []
    for size, source, cluster in items:
        for at in range(bisect_left(open_bins, (size, -1)), len(open_bins)):
            room, number = open_bins[at]
            if not (clusters[number] & cluster or sources[number][-1] & source):
                del open_bins[at]
                break
        else:
            room, number = capacity, len(clusters)
            sources.append([0] * max_per_source)
            clusters.append(0)
        clusters[number] |= cluster
        for times, seen in enumerate(sources[number]):
            sources[number][times] |= source
            if not seen & source:
                break
        if room > size:
            insort(open_bins, (room - size, number))
        chosen.append(number)
    return chosen


def _pack(table: pa.Table, capacity: int, max_per_source: int) -> pa.Table:
    rows = sorted(table.select(["n_tokens", "doc_id", "source", "cluster"]).to_pylist(), key=_by_id)
    bits: dict[tuple[str, str], int] = {}
    pieces, rests = [], []  # bin, document, piece, first token, tokens
    full = 0
    for row in rows:
        whole, rest = divmod(row["n_tokens"] or 0, capacity)
        for piece in range(whole):
            pieces.append((full, row["doc_id"], piece, piece * capacity, capacity))
            full += 1
        if rest or not whole:
            source = 1 << bits.setdefault(("source", row["source"]), len(bits))
            cluster = row["cluster"] and 1 << bits.setdefault(("cluster", row["cluster"]), len(bits))
            rests.append((rest, source, cluster or 0, row["doc_id"], whole))
    rests.sort(key=lambda item: -item[0])
    packed = [item for item in rests if item[0]]
    for number, (size, _, _, doc, piece) in zip(best_fit([i[:3] for i in packed], capacity, max_per_source), packed):
        pieces.append((full + number, doc, piece, piece * capacity, size))
    pieces += [(None, doc, 0, 0, 0) for size, _, _, doc, _ in rests if not size]
    first_bin = table["grp"][0].as_py() << 32
    columns = list(zip(*pieces))
    bins = pa.array([None if n is None else first_bin + n for n in columns[0]], pa.int64())
    kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64())
    return pa.table(
        [bins, *(pa.array(c, kind) for c, kind in zip(columns[1:], kinds))],
        names=["bin_id", "doc_id", "piece", "first_token", "n_tokens"],
    )


def _by_id(row: dict) -> tuple:
    return (row["doc_id"] is None, row["doc_id"] or 0, row["n_tokens"] or 0, row["source"], row["cluster"] or "")
