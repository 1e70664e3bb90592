"""Fixed-size filters that tell which keys may be in a table."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MOST_BITS = 29
"""A filter takes at most 64 MB.  With more keys than it has room for it lets more through, but never loses one."""
_CHUNK = 15


def mark(keys: DataFrame, n_keys: int, column: str = "key") -> np.ndarray:
    """A filter of ``keys``, which are evenly spread 64-bit integers."""
    bits = min(MOST_BITS, max(_CHUNK, math.ceil(math.log2(8 * max(1, n_keys)))))
    place = F.col(column).bitwiseAND((1 << bits) - 1)
    chunks = keys.groupBy(F.shiftright(place, _CHUNK).alias("chunk")).agg(
        F.bitmap_construct_agg(place.bitwiseAND((1 << _CHUNK) - 1)).alias("bits")
    )
    marks = np.zeros((1 << (bits - _CHUNK), 1 << (_CHUNK - 3)), np.uint8)
    for chunk in chunks.toLocalIterator():
        marks[chunk["chunk"]] = np.frombuffer(chunk["bits"], np.uint8)
    return marks.ravel()


def marked(marks: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Which ``keys`` may be in the filtered table; those not marked are surely absent."""
    place = keys.view(np.uint64) & np.uint64(8 * len(marks) - 1)
    return (marks[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1).astype(bool)
