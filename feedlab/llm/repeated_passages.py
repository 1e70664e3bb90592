"""Removal of passages that stand earlier in the corpus, by compressed indexes of candidate passages.

1. Each window of words has an anchor: the smallest hash among the short word
   sequences in it.  Equal windows have equal anchors, so a window can only be
   a repetition if its anchor occurs twice.
2. Consecutive windows with such an anchor form a passage.  Passages are dealt
   to shards by their anchor.  Those of frequent anchors are cut into single
   windows and dealt by these, and a task sends equal ones only once.
3. Each shard builds an FM-index of its passages and reads them backwards
   through it, which gives the earliest place of every window.
4. Documents drop every word of a window that has an earlier place.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlab.llm.fm_index import build_index, earliest_places
from feedlab.llm.marks import mark, marked
from feedlab.llm.words import SPACES, Sequences, Words, alphabet, in_slices, mix, words
from feedlab.plans.inputs import materialize

SHARD_PASSAGES = 16_384
FREQUENT = 1024
"""An anchor with more passages is frequent."""
SEEN = 1 << 20
"""Windows with frequent anchors that a task remembers at a time."""
WORD_BYTES = 5
"""Part of a word's hash that a passage carries: two words of windows otherwise equal are mixed up with a chance of 2**-40."""
_LETTERS = alphabet(SPACES)


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 20) -> DataFrame:
    """One row per row of ``docs``: ``doc_id, n_words, n_removed, text``.

    Words are runs of non-space characters.  A word goes if it lies in a
    ``window`` of consecutive words that also starts earlier: in a document
    with a smaller id, or further up in the same one.  Windows are judged on
    the texts as given.  ``text`` has the remaining words with one space
    between them.  A null text has no words; a null id comes before all others.
    Rows that share an id are judged as one document: what stands at the same
    place in both is no repetition.
    """
    anchor = max(1, window * 2 // 5, window - 62)  # a passage then has at most 63 windows
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    anchors = texts.select("text").mapInArrow(lambda batches: _anchor_keys(batches, window, anchor), "key long")
    repeated = materialize(anchors.groupBy("key").agg(F.count("*").alias("n")).where("n > 1"))
    total = repeated.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0)), F.count_if(F.col("n") > FREQUENT)).first()
    hot = repeated.where(F.col("n") > FREQUENT)
    suspects = Suspects(window, anchor, mark(repeated, total[0]), mark(hot, total[2]))

    passages = texts.mapInArrow(lambda batches: _passages(batches, suspects), "doc_id long, start int, key long, digest long, words binary")
    shard = F.pmod(F.xxhash64("key"), F.lit(1 + total[1] // SHARD_PASSAGES))
    originals = passages.groupBy(shard).applyInArrow(
        lambda table: _originals(table, window), "doc_id long, start int, digest long, windows long"
    )
    place = F.struct("start", "digest", "windows")
    originals = originals.groupBy(F.col("doc_id").alias("id")).agg(F.collect_list(place).alias("originals"))
    return (
        texts.join(originals, F.col("doc_id").eqNullSafe(F.col("id")), "left")
        .select("doc_id", "text", "originals")
        .mapInArrow(lambda batches: _cut(batches, suspects), "doc_id long, n_words long, n_removed long, text string")
    )


class Suspects(NamedTuple):
    """Window and anchor size, and filters of the anchors that occur twice and of the frequent ones."""

    window: int
    anchor: int
    repeated: np.ndarray
    frequent: np.ndarray


class Passages(NamedTuple):
    """Runs of windows: first word and number of windows, the key that equal windows share, and a digest of all words."""

    start: np.ndarray
    count: np.ndarray
    key: np.ndarray
    digest: np.ndarray
    frequent: np.ndarray


def _runs(found: Words, sequences: Sequences, window: int, anchor: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First window, number of windows and anchor hash of each run of windows with the same anchor."""
    size = np.diff(found.bounds)
    at = np.flatnonzero(np.arange(len(found.key)) + window <= np.repeat(found.bounds[1:], size))
    if not len(at):
        return at, at, np.empty(0, np.uint64)
    key = sequences.hashes(np.arange(len(found.key) - anchor + 1), anchor)
    low = np.uint64(0xFFFFFF)
    least = (key & ~low) | (np.arange(len(key), dtype=np.uint64) & low)  # of equal hashes, the first one counts
    reach, span = 1, window - anchor + 1
    while reach < span:
        step = min(reach, span - reach)
        least[:-step] = np.minimum(least[:-step], least[step:])
        reach += step
    place = at + ((least[at] - at.astype(np.uint64)) & low).astype(np.int64)
    first = np.flatnonzero((np.diff(place, prepend=-1) != 0) | (np.diff(at, prepend=-1) != 1))
    return at[first], np.diff(np.append(first, len(at))), key[place[first]]


def _anchor_keys(batches: Iterator[pa.RecordBatch], window: int, anchor: int) -> Iterator[pa.RecordBatch]:
    for batch in in_slices(batches):
        found = words(batch.column("text"), _LETTERS)
        _, _, key = _runs(found, Sequences(found), window, anchor)
        yield pa.RecordBatch.from_arrays([pa.array(key.view(np.int64))], ["key"])


def _suspect_passages(found: Words, suspects: Suspects) -> Passages:
    sequences = Sequences(found)
    start, count, key = _runs(found, sequences, suspects.window, suspects.anchor)
    kept = marked(suspects.repeated, key)
    start, count, key = start[kept], count[kept], key[kept]
    alone = marked(suspects.frequent, key)
    each = np.where(alone, count, 1)
    ahead = np.arange(each.sum()) - np.repeat(np.cumsum(each) - each, each)
    start, count, key, alone = (np.repeat(column, each) for column in (start, count, key, alone))
    start, count = start + ahead, np.where(alone, 1, count)
    first, last = (sequences.hashes(at, suspects.window) for at in (start, start + count - 1))
    return Passages(start, count, np.where(alone, first, key), mix(first * np.uint64(3) + last), alone)


def _unseen(seen: dict, part: Passages, doc: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Passages to send: of equal windows with a frequent anchor, only those before any sent earlier."""
    kept = ~part.frequent
    often = np.flatnonzero(part.frequent)
    often = often[np.lexsort((start[often], doc[often]))]
    digest, first = np.unique(part.digest[often], return_index=True)
    for i, key, place in zip(often[first].tolist(), digest.tolist(), zip(doc[often[first]].tolist(), start[often[first]].tolist())):
        if key not in seen or place < seen[key]:
            kept[i], seen[key] = True, place
    if len(seen) > SEEN:
        seen.clear()
    return kept


def _passages(batches: Iterator[pa.RecordBatch], suspects: Suspects) -> Iterator[pa.RecordBatch]:
    seen: dict[int, tuple[int, int]] = {}
    for batch in in_slices(batches):
        found = words(batch.column("text"), _LETTERS)
        part = _suspect_passages(found, suspects)
        text = np.searchsorted(found.bounds, part.start, "right") - 1
        doc = batch.column("doc_id").fill_null(np.iinfo(np.int64).min).to_numpy()[text]
        kept = _unseen(seen, part, doc, part.start - found.bounds[text])
        part = Passages(*(column[kept] for column in part))
        text = np.searchsorted(found.bounds, part.start, "right") - 1
        size = part.count + suspects.window - 1
        bounds = np.concatenate(([0], np.cumsum(size)))
        taken = found.key[np.arange(bounds[-1]) + np.repeat(part.start - bounds[:-1], size)]
        taken = np.ascontiguousarray(taken.view(np.uint8).reshape(-1, 8)[:, :WORD_BYTES])
        arrays = [
            batch.column("doc_id").take(pa.array(text)),
            pa.array((part.start - found.bounds[text]).astype(np.int32)),
            pa.array(part.key.view(np.int64)),
            pa.array(part.digest.view(np.int64)),
            pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(size), [None, pa.py_buffer(bounds * WORD_BYTES), pa.py_buffer(taken)]).cast(pa.binary()),
        ]
        yield pa.RecordBatch.from_arrays(arrays, ["doc_id", "start", "key", "digest", "words"])


def _originals(table: pa.Table, window: int) -> pa.Table:
    """The windows of each passage that stand nowhere earlier, as the bits of a number."""
    table = table.take(pc.sort_indices(table, [("doc_id", "ascending"), ("start", "ascending")], null_placement="at_start"))
    _, once = np.unique(table["digest"].to_numpy(), return_index=True)
    table = table.take(pa.array(np.sort(once)))  # later copies of a passage have no window of their own
    lists = table["words"].combine_chunks()
    size = pc.binary_length(lists).to_numpy().astype(np.int64) // WORD_BYTES
    words = np.zeros((size.sum(), 8), np.uint8)
    words[:, :WORD_BYTES] = np.frombuffer(b"".join(lists.to_pylist()), np.uint8).reshape(-1, WORD_BYTES)
    _, code = np.unique(words.view(np.int64).ravel(), return_inverse=True)
    start = np.cumsum(size + 1) - size - 1
    text = np.zeros(len(code) + len(size), np.int64)
    text[np.arange(len(code)) + np.repeat(np.arange(len(size)), size)] = code + 1
    first = earliest_places(build_index(text, window), text, start, size, window)
    original = first == start[:, None] + np.arange(first.shape[1])
    bits = original @ (1 << np.arange(first.shape[1]))
    return table.select(["doc_id", "start", "digest"]).append_column("windows", pa.array(bits)).filter(pa.array(bits != 0))


def _cut(batches: Iterator[pa.RecordBatch], suspects: Suspects) -> Iterator[pa.RecordBatch]:
    for batch in in_slices(batches):
        found = words(batch.column("text"), _LETTERS)
        part = _suspect_passages(found, suspects)
        repeated = np.zeros(len(found.key) + 1, np.int8)
        repeated[np.arange(part.count.sum()) + np.repeat(part.start - np.cumsum(part.count) + part.count, part.count)] = 1

        lists = batch.column("originals")
        known = lists.flatten()
        text = np.repeat(np.arange(len(lists)), np.nan_to_num(lists.value_lengths().to_numpy(zero_copy_only=False)).astype(np.int64))
        at = found.bounds[text] + known.field("start").to_numpy()
        run = np.minimum(np.searchsorted(part.start, at), max(0, len(part.start) - 1))
        if len(part.start):
            # Rows that share an id get each other's passages too.
            own = (part.start[run] == at) & (part.digest[run] == known.field("digest").to_numpy().view(np.uint64))
            at, bits = at[own], known.field("windows").to_numpy()[own]
            for ahead in range(int(part.count.max(initial=0))):
                repeated[at[bits >> ahead & 1 == 1] + ahead] = 0

        covered = np.zeros(len(repeated) + suspects.window, np.int64)
        np.add.at(covered, np.flatnonzero(repeated), 1)
        np.add.at(covered, np.flatnonzero(repeated) + suspects.window, -1)
        kept = np.cumsum(covered)[: len(found.key)] == 0
        removed = np.concatenate(([0], np.cumsum(~kept)))[found.bounds]
        texts = []
        for i, value in enumerate(batch.column("text").to_pylist()):
            own = (value or "").encode().split()
            texts.append(b" ".join(compress(own, kept[found.bounds[i] : found.bounds[i + 1]].tolist())).decode())
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(np.diff(found.bounds)), pa.array(np.diff(removed)), pa.array(texts, pa.string())],
            ["doc_id", "n_words", "n_removed", "text"],
        )
