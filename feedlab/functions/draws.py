"""Hash buckets of ids, equal to those of other systems."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark's xxhash64 hashes each column with the hash of the previous columns
# as its seed, starting from 42.  This long hashes to 0 under seed 42, so
# putting it first makes the next column hash with seed 0, as standard XXH64.
_SEED_ZERO_PREFIX = -365884300664092260


def _as_col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def unsigned_bucket(id_col, buckets: int) -> Column:
    """``XXH64(id as 8 little-endian bytes, seed 0)`` read unsigned, mod ``buckets``.

    Spark's hash is a signed long; a negative value ``h`` stands for the
    unsigned ``h + 2^64``, hence the correction by ``2^64 mod buckets``.
    """
    h = F.xxhash64(F.lit(_SEED_ZERO_PREFIX).cast("long"), _as_col(id_col).cast("long"))
    wrap = (1 << 64) % buckets
    base = F.pmod(h, F.lit(buckets).cast("long"))
    return F.pmod(base + F.when(h < 0, F.lit(wrap)).otherwise(0), F.lit(buckets)).cast("int")
