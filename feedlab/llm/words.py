"""Words of a batch of texts as 64-bit hashes, found with array operations.

Texts arrive as the UTF-8 bytes of an Arrow string column.  A word is a run of
"word bytes"; the separators are ASCII, so a run of bytes is also a run of
characters.  No Python string is made per word, which keeps the cost near a
few passes over the bytes.  Two different words share a hash with a chance of
about 2**-64.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK = 1 << 18
"""Bytes hashed at a time, so that the temporary arrays stay in the cache."""

SLICE_BYTES = 1 << 22
"""Text taken from an Arrow batch at a time, which bounds the memory of a task."""

SPACES = b" \t\n\x0b\x0c\r"

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


class Alphabet(NamedTuple):
    """Which bytes belong to words, and the value each adds to a word's hash."""

    is_word: np.ndarray
    value: np.ndarray


class Words(NamedTuple):
    """Words in text order: their hash, first byte, byte after the last, and the bounds of each text."""

    key: np.ndarray
    start: np.ndarray
    stop: np.ndarray
    bounds: np.ndarray

    @property
    def text(self) -> np.ndarray:
        """Number of the text that each word is in."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def alphabet(separators: bytes, fold_case: bool = False) -> Alphabet:
    """Words are runs of bytes outside ``separators``; ``fold_case`` equates A-Z with a-z."""
    is_word = np.ones(256, dtype=bool)
    is_word[list(separators)] = False
    value = mix(np.arange(1, 257, dtype=np.uint64))
    if fold_case:
        for table in (is_word, value):
            table[ord("A") : ord("Z") + 1] = table[ord("a") : ord("z") + 1]
    return Alphabet(is_word, value)


def mix(x: np.ndarray) -> np.ndarray:
    """A one-to-one scrambling of 64-bit integers (the finaliser of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string column and the bounds of each text; a null text is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    if len(column) == 0:
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    return raw[bounds[0] : bounds[-1]], bounds - bounds[0]


def in_slices(batches: Iterator[pa.RecordBatch], text_col: str = "text") -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most SLICE_BYTES of text, or of one longer text."""
    for batch in batches:
        for low, high in slice_bounds(batch.column(text_col)):
            yield batch.slice(low, high - low)


def slice_bounds(column: pa.Array) -> Iterator[tuple[int, int]]:
    """First row and row after the last of each slice."""
    sizes = pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False)
    end = np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))
    low = 0
    while low < len(column):
        high = max(low + 1, int(np.searchsorted(end, end[low] + SLICE_BYTES, "right")) - 1)
        yield low, high
        low = high


_powers = np.ones(1, np.uint64), np.ones(1, np.uint64)


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers
    if len(_powers[0]) < n:
        tables = []
        for base in (_BASE, _BASE_INVERSE):
            table = np.full(n, base, np.uint64)
            table[0] = 1
            tables.append(np.multiply.accumulate(table))
        _powers = tables[0], tables[1]
    return _powers


def range_hashes(data: np.ndarray, value: np.ndarray, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
    """Hash of each byte range ``[start, stop)`` of one block."""
    power, inverse = _power_tables(len(data) + 1)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(value[data] * power[: len(data)], out=total[1:])
    return mix((total[stop] - total[start]) * inverse[start])


def _blocks(data: np.ndarray, is_word: np.ndarray):
    """Blocks of whole words: each ends after a separator, or with the data."""
    at = 0
    while at < len(data):
        end, step = min(at + BLOCK, len(data)), 1024
        while end < len(data):
            gap = np.flatnonzero(~is_word[data[end - 1 : end - 1 + step]])
            if len(gap):
                end += int(gap[0])
                break
            end, step = min(end + step, len(data)), step * 2
        yield at, end
        at = end


def words(column: pa.Array, letters: Alphabet) -> Words:
    """All words of all texts of a column."""
    data, bounds = text_bytes(column)
    breaks = bounds[1:-1]
    keys, starts, stops = [], [], []
    # A text may end within a block, so the first word after its end starts anew there.
    for low, high in _blocks(data, letters.is_word):
        block = data[low:high]
        inside = letters.is_word[block]
        edge = np.zeros(len(block) + 1, bool)
        edge[0], edge[-1] = True, True
        first, last = np.searchsorted(breaks, [low, high])
        edge[breaks[first:last] - low] = True
        start = np.flatnonzero(inside & (edge[:-1] | ~np.concatenate(([False], inside[:-1]))))
        stop = np.flatnonzero(inside & (edge[1:] | ~np.concatenate((inside[1:], [False])))) + 1
        keys.append(range_hashes(block, letters.value, start, stop))
        starts.append(start + low)
        stops.append(stop + low)
    if not keys:
        none = np.empty(0, np.int64)
        return Words(np.empty(0, np.uint64), none, none, np.zeros(len(bounds), np.int64))
    start = np.concatenate(starts)
    return Words(np.concatenate(keys), start, np.concatenate(stops), np.searchsorted(start, bounds))


def windows(found: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of the ``size`` words from each word on, and whether they all lie in its text."""
    key = np.zeros(len(found.key), np.uint64)
    for ahead in range(size):
        part = found.key[ahead:]
        key[: len(part)] = mix(key[: len(part)] * np.uint64(3) + part)
    left = np.repeat(found.bounds[1:], np.diff(found.bounds)) - np.arange(len(key))
    return key, left >= size


class Sequences:
    """Hashes of any runs of some words, from one pass over the words."""

    def __init__(self, found: Words):
        power, self._inverse = _power_tables(len(found.key) + 1)
        self._total = np.zeros(len(found.key) + 1, np.uint64)
        np.cumsum(found.key * power[: len(found.key)], out=self._total[1:])

    def hashes(self, start: np.ndarray, size: int) -> np.ndarray:
        """Hash of the ``size`` words from each of ``start`` on."""
        return mix((self._total[start + size] - self._total[start]) * self._inverse[start])


def distinct_words(column: pa.Array, letters: Alphabet) -> tuple[Words, pa.Array, np.ndarray, np.ndarray]:
    """All words; the distinct ones as strings, their keys, and which of them each word is."""
    found = words(column, letters)
    keys, first, which = np.unique(found.key, return_index=True, return_inverse=True)
    data, _ = text_bytes(column)
    size = found.stop[first] - found.start[first]
    bounds = np.concatenate(([0], np.cumsum(size)))
    index = np.arange(bounds[-1]) + np.repeat(found.start[first] - bounds[:-1], size)
    strings = pa.LargeStringArray.from_buffers(len(keys), pa.py_buffer(bounds), pa.py_buffer(data[index]))
    return found, strings, keys, which
