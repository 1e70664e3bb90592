"""The trie of all conversation beginnings: who shares how many first turns, and what caching them saves.

Conversations become paths of turn digests, sorted and cut into ranges.  A trie
node whose conversations all lie in one range is finished there.  The other
nodes are beginnings of the first path of some range.  These paths are few,
and their trie is the skeleton: every range gets it, adds up its own share of
each skeleton node, and the shares are then reduced to whole nodes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlab.plans.inputs import materialize

_TURN = 16
_IDS = 1000
"""Ids of a skeleton node that are joined into one row."""
_NONE = hashlib.sha256().hexdigest()
_NODE = "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long"
_PARTS = f"{_NODE}, ends_sha256 string, parent_key long, key long, size long, ids string"


def prefix_trie(conversations: DataFrame, id_col: str = "conv_id", turns_col: str = "turns") -> DataFrame:
    """One row per node of the trie.

    ``conversations`` has one row per conversation, with its turns in order as
    an array of ``struct<role, text>``.  A null role or text is empty, and a
    null array has no turns.  A node stands for all conversations that begin
    with the same ``depth`` turns; the root has depth 0.  Rows without an id
    are left out, rows that share one count as conversations of their own, and
    without any rows there is no root.

    ``conv_id`` is the node's smallest conversation and ``parent_conv_id`` that
    of its parent.  ``n_convs``, ``n_children`` and ``n_leaves`` count its
    conversations, its children and the childless nodes of its subtree, itself
    included.  ``saved_tokens`` sums over the subtree the bytes of each node's
    last text, once for every conversation but the first: what a cache of
    beginnings need not read again.  ``ends_sha256`` is the digest of the ids of
    the conversations that end at the node, ascending and joined by commas.

    The turns of one conversation meet in one task.
    """
    part = lambda turn, name: F.coalesce(turn[name].cast("string"), F.lit(""))
    role, text = lambda t: part(t, "role"), lambda t: part(t, "text")
    digest = lambda t: F.md5(F.concat(F.length(role(t)).cast("string"), F.lit(":"), role(t), text(t)).cast("binary"))
    turns = F.coalesce(F.col(turns_col), F.array())
    paths = materialize(
        conversations.where(F.col(id_col).isNotNull()).select(
            F.unhex(F.array_join(F.transform(turns, digest), "")).alias("path"),
            F.col(id_col).cast("long").alias("conv_id"),
            F.transform(turns, lambda t: F.octet_length(text(t))).alias("sizes"),
        )
    )
    ranges = materialize(paths.repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id"))
    number = F.spark_partition_id()
    firsts = ranges.groupBy(number.alias("range")).agg(F.min(F.struct("path", "conv_id"))["path"].alias("path")).orderBy("range").collect()
    skeleton = _skeleton({r["range"]: bytes(r["path"]) for r in firsts})
    parts = materialize(
        ranges.withColumn("range", number).mapInArrow(lambda batches: _finish(batches, skeleton), _PARTS)
    )

    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    shares = parts.where("size is not null").groupBy("key", "depth", "size").agg(F.min("conv_id").alias("conv_id"), *sums)
    # There are no more of these rows than the skeleton has turns, and every task has that already.
    whole = _roll_up(skeleton, [share.asDict() for share in shares.collect()])
    top = paths.sparkSession.createDataFrame(whole, f"key long, {_NODE}")
    ends = parts.where("ids is not null").select("key", "conv_id", "ids").repartition("key").sortWithinPartitions("key", "conv_id")
    ends = ends.mapInArrow(_digests, "key long, ends_sha256 string")
    top = top.join(ends, "key", "left").withColumn("ends_sha256", F.coalesce("ends_sha256", F.lit(_NONE)))

    names = [*(field.split()[0] for field in _NODE.split(", ")), "ends_sha256"]
    above = top.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("above"))
    nodes = parts.where("key is null").join(F.broadcast(above), "parent_key", "left")
    nodes = nodes.withColumn("parent_conv_id", F.coalesce("parent_conv_id", "above"))
    return nodes.select(names).unionByName(top.select(names))


class Skeleton(NamedTuple):
    """The trie of the first path of every range.

    A node is known by the first range whose path passes through it and by its
    depth.  ``owner[i][d]`` is that range for the node at depth ``d`` of path ``i``.
    """

    place: dict[int, int]
    paths: list[np.ndarray]
    owner: list[np.ndarray]

    def key(self, path: int, depth: int) -> int:
        return int(self.owner[path][depth]) << 32 | depth


def _skeleton(firsts: dict[int, bytes]) -> Skeleton:
    paths = [_turns(path) for path in firsts.values()]
    owner: list[np.ndarray] = []
    for i, path in enumerate(paths):
        own = np.full(len(path) + 1, i)
        if i:
            shared = _common(paths[i - 1], path) + 1
            own[:shared] = owner[-1][:shared]
        owner.append(own)
    return Skeleton({number: i for i, number in enumerate(firsts)}, paths, owner)


def _turns(data: bytes | np.ndarray) -> np.ndarray:
    """The digests of a path, as pairs of integers."""
    return np.frombuffer(data, np.int64).reshape(-1, _TURN // 8)


def _common(a: np.ndarray, b: np.ndarray) -> int:
    """Number of first turns that two paths share."""
    n = min(len(a), len(b))
    differs = (a[:n] != b[:n]).any(axis=1)
    return int(differs.argmax()) if differs.any() else n


class _Level(NamedTuple):
    """The nodes of one depth in a range; ``ends`` has the rows that end there, and ``at`` their nodes."""

    parent: np.ndarray
    n_convs: np.ndarray
    conv_id: np.ndarray
    size: np.ndarray
    shared: np.ndarray
    ends: np.ndarray
    at: np.ndarray


def _finish(batches: Iterator[pa.RecordBatch], skeleton: Skeleton) -> Iterator[pa.RecordBatch]:
    """The finished nodes of a range, and its shares of the skeleton nodes."""
    table = pa.Table.from_batches(batches) if (batches := list(batches)) else None
    if table is None or not table.num_rows:
        return
    table = table.combine_chunks()
    conv = table["conv_id"].to_numpy()
    lists = table["sizes"].combine_chunks()
    length, size = lists.value_lengths().to_numpy(), lists.flatten().to_numpy()
    start = np.cumsum(length, dtype=np.int64) - length
    turn = _turns(b"".join(table["path"].to_pylist()))
    place = skeleton.place[table["range"][0].as_py()]
    last = turn[start[-1] : start[-1] + length[-1]]
    onward = _common(last, skeleton.paths[place + 1]) if place + 1 < len(skeleton.paths) else 0

    def key_of(node: int, depth: int) -> int:
        """A skeleton node lies on this range's first path, or else on that of the next one."""
        return skeleton.key(place if node == 0 and depth <= length[0] else place + 1, depth)

    levels = _levels(conv, length, start, turn, size, onward)
    leaves = saved = children = np.empty(0, np.int64)
    for depth in range(len(levels) - 1, -1, -1):
        level = levels[depth]
        count, below, kept = (np.zeros(len(level.n_convs), np.int64) for _ in range(3))
        if depth + 1 < len(levels):
            own = ~levels[depth + 1].shared  # children in the skeleton are added when whole
            parent = levels[depth + 1].parent[own]
            for total, part in ((count, np.ones(len(parent), np.int64)), (below, leaves[own]), (kept, saved[own])):
                np.add.at(total, parent, part)
        children, leaves, saved = count, below, kept
        done = ~level.shared
        leaves[done & (children == 0)] = 1
        saved[done] += (level.n_convs[done] - 1) * level.size[done]
        yield from _rows(depth, level, levels[depth - 1] if depth else None, (level.n_convs, children, leaves, saved), conv, key_of)


def _levels(conv, length, start, turn, size, onward: int) -> list[_Level]:
    rows = np.arange(len(conv))
    node = np.zeros(len(conv), np.int64)
    levels = []
    for depth in range(int(length.max()) + 1):
        if depth:
            inside = length[rows] >= depth
            rows, above = rows[inside], node[inside]
            key = turn[start[rows] + depth - 1]
            new = np.concatenate(([True], (above[1:] != above[:-1]) | (key[1:] != key[:-1]).any(axis=1)))
        else:
            above, new = node, np.arange(len(conv)) == 0
        node = np.cumsum(new) - 1
        first = np.flatnonzero(new)
        shared = np.zeros(len(first), bool)
        shared[0] = rows[0] == 0  # on the range's own first path
        shared[-1] |= depth <= onward and rows[-1] == len(conv) - 1  # on the first path of the next one
        done = length[rows] == depth
        levels.append(
            _Level(
                above[first],
                np.diff(np.append(first, len(rows))),
                np.minimum.reduceat(conv[rows], first),
                size[start[rows[first]] + depth - 1].astype(np.int64) if depth else np.zeros(1, np.int64),
                shared,
                rows[done],
                node[done],
            )
        )
    return levels


def _rows(depth, level, above, counts, conv, key_of) -> Iterator[pa.RecordBatch]:
    """The nodes of one depth, and the range's shares of those in the skeleton."""
    ids = pc.cast(pa.array(conv[level.ends]), pa.string()).to_pylist()
    low, high = np.searchsorted(level.at, [np.arange(len(level.n_convs)), np.arange(1, len(level.n_convs) + 1)])
    columns = ("n_convs", "n_children", "n_leaves", "saved_tokens")
    done = np.flatnonzero(~level.shared)
    if len(done):
        parent = level.parent[done]
        known = ~above.shared[parent]
        yield _batch(
            len(done),
            depth=np.full(len(done), depth),
            conv_id=level.conv_id[done],
            parent_conv_id=pa.array(above.conv_id[parent], mask=~known),
            parent_key=[None if k else key_of(node, depth - 1) for k, node in zip(known, parent)],
            ends_sha256=[hashlib.sha256(",".join(ids[low[i] : high[i]]).encode()).hexdigest() if low[i] < high[i] else _NONE for i in done],
            **{name: count[done] for name, count in zip(columns, counts)},
        )
    for i in np.flatnonzero(level.shared):
        key = [key_of(i, depth)]
        share = {name: count[i : i + 1] for name, count in zip(columns, counts)}
        yield _batch(1, depth=[depth], conv_id=level.conv_id[i : i + 1], key=key, size=level.size[i : i + 1], **share)
        for at in range(low[i], high[i], _IDS):
            yield _batch(1, key=key, conv_id=[int(ids[at])], ids=[",".join(ids[at : min(at + _IDS, high[i])])])


def _batch(n: int, **columns) -> pa.RecordBatch:
    text = ("ends_sha256", "ids")
    names = [field.split()[0] for field in _PARTS.split(", ")]
    arrays = [pa.array(columns.get(name, [None] * n), pa.string() if name in text else pa.int64()) for name in names]
    return pa.RecordBatch.from_arrays(arrays, names)


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digest of the ids of each skeleton node, whose rows come in order."""
    row = lambda key, digest: pa.RecordBatch.from_arrays([pa.array([key]), pa.array([digest.hexdigest()])], ["key", "ends_sha256"])
    before, digest = None, hashlib.sha256()
    for batch in batches:
        for key, ids in zip(batch["key"].to_pylist(), batch["ids"].to_pylist()):
            if key != before:
                if before is not None:
                    yield row(before, digest)
                before, digest = key, hashlib.sha256()
            else:
                digest.update(b",")
            digest.update(ids.encode())
    if before is not None:
        yield row(before, digest)


def _roll_up(skeleton: Skeleton, shares: list[dict]) -> list[tuple]:
    """Whole skeleton nodes: each one's own share and those of the skeleton nodes below it."""
    nodes = {share["key"]: share for share in shares}
    parent = {
        skeleton.key(i, depth): skeleton.key(i, depth - 1) for i, path in enumerate(skeleton.paths) for depth in range(1, len(path) + 1)
    }
    for key, node in sorted(nodes.items(), key=lambda item: -item[1]["depth"]):
        if node["n_children"] == 0:
            node["n_leaves"] = 1
        node["saved_tokens"] += (node["n_convs"] - 1) * node["size"]
        if node["depth"]:
            above = nodes[parent[key]]
            above["n_children"] += 1
            above["n_leaves"] += node["n_leaves"]
            above["saved_tokens"] += node["saved_tokens"]
    above = lambda key: nodes[parent[key]]["conv_id"] if key in parent else None
    counts = ("n_convs", "n_children", "n_leaves", "saved_tokens")
    return [(key, n["conv_id"], n["depth"], above(key), *(n[c] for c in counts)) for key, n in nodes.items()]
