"""A compressed full-text index of short passages: Burrows-Wheeler transform in a wavelet matrix.

The index finds passages by reading them backwards, one word at a time, without
the sorted suffixes at hand.  It takes about 1.5 bits for each word of the text
and binary digit of the word codes.  All functions work on many passages at
once.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np


class Bits(NamedTuple):
    """A bit vector that counts the ones before any place in constant time."""

    words: np.ndarray
    before: np.ndarray

    def ones(self, at: np.ndarray) -> np.ndarray:
        word = at >> 6
        below = self.words[word] & ((np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1))
        return self.before[word] + np.bitwise_count(below)


def pack(bits: np.ndarray) -> Bits:
    words = np.packbits(np.append(bits, np.zeros(64 - len(bits) % 64, bool)), bitorder="little").view(np.uint64)
    count = np.bitwise_count(words)
    return Bits(words, (np.cumsum(count, dtype=np.int64) - count).astype(np.int32))


class PassageIndex(NamedTuple):
    """Index of a text of passages, made by :func:`build_index`.

    ``levels`` is the wavelet matrix: a bit vector for each binary digit of the
    word codes, highest first, and the number of its zeros.  ``shift`` leads
    from a word's place there to its place among the sorted suffixes.
    Suffixes that begin with the same words, as many as a window has, form a
    group: ``groups`` marks its first suffix and ``first`` holds its earliest
    place in the text.
    """

    levels: list[tuple[Bits, int]]
    shift: np.ndarray
    groups: Bits
    first: np.ndarray

    def extend(self, word: np.ndarray, low: np.ndarray) -> np.ndarray:
        """Backward search: the first suffix of each match after it is extended to the left by ``word``."""
        for digit, (bits, zeros) in enumerate(self.levels):
            ones = bits.ones(low)
            low = np.where(word >> (len(self.levels) - 1 - digit) & 1, zeros + ones, low - ones)
        return low + self.shift[word]


def build_index(text: np.ndarray, window: int) -> PassageIndex:
    """Index ``text``: words as codes from 1, with a 0 after every passage."""
    order = _suffix_order(text)
    seen = text[order - 1]  # the word before each suffix; before the first passage stands the last 0
    levels = []
    for digit in range(int(text.max()).bit_length() - 1, -1, -1):
        one = (seen >> digit & 1).astype(bool)
        levels.append((pack(one), int(len(one) - one.sum())))
        seen = np.concatenate((seen[~one], seen[one]))
    runs = np.flatnonzero(np.diff(seen, prepend=-1))
    shift = np.cumsum(np.bincount(text)) - np.bincount(text)
    shift[seen[runs]] -= runs

    same = np.ones(len(order) - 1, bool)
    for ahead in range(window):
        word = text[np.minimum(order + ahead, len(text) - 1)]
        same &= (word[1:] == word[:-1]) & (word[1:] > 0)
    new = np.concatenate(([True], ~same))
    return PassageIndex(levels, shift, pack(new), np.minimum.reduceat(order, np.flatnonzero(new)))


def _suffix_order(text: np.ndarray) -> np.ndarray:
    """Suffixes in order, each up to the end of its passage; equal ones by place."""
    end = text == 0
    rank = np.where(end, np.cumsum(end) - 1, text + end.sum() - 1)
    length = 1
    while True:  # ranks by twice as many words each time
        ahead = np.zeros(len(rank), np.int64)
        ahead[: max(0, len(rank) - length)] = rank[length:]
        key = rank * (int(rank.max()) + 1) + ahead
        order = np.argsort(key)
        rank = np.empty(len(key), np.int64)
        rank[order] = np.cumsum(np.diff(key[order], prepend=key[order[0]]) != 0)
        if rank[order[-1]] == len(rank) - 1:
            return order
        length *= 2


def earliest_places(index: PassageIndex, text: np.ndarray, start: np.ndarray, size: np.ndarray, window: int) -> np.ndarray:
    """For every window of some indexed passages, its earliest place in the text: one row a passage, padded with -1.

    The passages are read backwards side by side.  As the index holds them,
    their match never breaks off, and its first suffix tells the group.
    """
    found = np.full((len(size), int(size.max()) - window + 1), -1)
    by_size = np.argsort(-size)
    low = np.zeros(len(size), np.int64)
    for matched in range(1, int(size.max()) + 1):
        active = by_size[: np.searchsorted(-size[by_size], -matched, "right")]
        at = size[active] - matched
        low[active] = index.extend(text[start[active] + at], low[active])
        if matched >= window:
            found[active, at] = index.first[index.groups.ones(low[active] + 1) - 1]
    return found
