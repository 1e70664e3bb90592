"""Hard negatives against a plain search."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from feedlab.llm import hard_negatives as hn

SCHEMA = "vec_id long, embedding array<float>, label int, anchor_id string"


def plain(rows, anchors):
    """Expected rows for distinct ids and vectors of one length."""
    numbers = {i: (label, [int(np.floor(256 * float(x))) for x in vector]) for i, vector, label, _ in rows}
    found = set()
    for a in anchors:
        label, own = numbers[a]
        scored = sorted((-sum(x * y for x, y in zip(own, vector)), i) for i, (_, vector) in numbers.items())
        positives = [(s, i) for s, i in scored if i != a and numbers[i][0] == label][:5]
        others = [(s, i) for s, i in scored if numbers[i][0] != label]
        for p, i in positives:
            hard = [(s, j) for s, j in others if 50 * -p <= 100 * -s <= 95 * -p][:3]
            found |= {(a, i, rank, j, -p, -s) for rank, (s, j) in enumerate(hard, 1)}
    return found


def test_equals_plain_search_with_copies_and_small_blocks(spark, monkeypatch):
    monkeypatch.setattr(hn, "ROWS", 20)
    monkeypatch.setattr(hn, "ANCHORS", 5)
    random = np.random.default_rng(1)
    centres = np.float32(random.normal(size=(6, 8)))
    rows = [(i, (centres[i % 6] + random.normal(size=8) * 0.3).tolist(), i % 4, "x") for i in range(90)]
    rows += [(100 + i, centres[0].tolist(), i % 2, "x") for i in range(40)]  # ties
    got = hn.hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 10 == 0)
    want = plain([(i, np.float32(v), label, x) for i, v, label, x in rows], [i for i, *_ in rows if i % 10 == 0])
    assert {tuple(r) for r in got.collect()} == want and want


def test_rows_that_take_no_part(spark):
    rows = [
        (0, [1.0, 0.0], 1, None),
        (0, [1.0, 0.0], 1, None),
        (1, [1.0, 0.0], 1, None),
        (2, [0.8, 0.0], 2, None),
        (3, [0.9, float("nan")], 2, None),
        (4, [0.9, None], 2, None),
        (5, None, 2, None),
        (6, [0.9, 0.0], None, None),
        (None, [0.9, 0.0], 2, None),
        (7, [0.9], 2, None),
        (8, [], 2, None),
    ]
    got = hn.hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") == 0).collect()
    assert [tuple(r) for r in got] == [(0, 1, 1, 2, 65536, 256 * 204)]
    empty = spark.createDataFrame([], SCHEMA)
    assert hn.hard_negatives(empty, F.col("vec_id") == 0).count() == 0


@pytest.mark.parametrize("largest", [1, 200, 10**6, 10**8])
def test_products_are_exact(largest):
    random = np.random.default_rng(largest)
    a, b = (random.integers(-largest, largest + 1, size=(n, 64)) for n in (7, 11))
    assert (hn.inner_products(a, b) == a.astype(object) @ b.T.astype(object)).all()
