"""Removal of repeated passages against a plain search."""

import random

import numpy as np
import pytest

from feedlab.llm import repeated_passages as rp
from feedlab.llm.marks import mark, marked

SCHEMA = "doc_id long, text string, start int"


def plain(docs, window):
    first, words = {}, [(i, (text or "").split()) for i, text in docs]
    for i, own in words:
        for at in range(len(own) - window + 1):
            key = tuple(own[at : at + window])
            first[key] = min(first.get(key, (i, at)), (i, at))
    out = []
    for i, own in words:
        gone = set()
        for at in range(len(own) - window + 1):
            if first[tuple(own[at : at + window])] < (i, at):
                gone |= set(range(at, at + window))
        out.append((i, len(own), len(gone), " ".join(w for at, w in enumerate(own) if at not in gone)))
    return sorted(out)


@pytest.mark.parametrize("frequent, window", [(1024, 20), (3, 20), (1024, 5), (2, 1)])
def test_equals_plain_search(spark, monkeypatch, frequent, window):
    monkeypatch.setattr(rp, "FREQUENT", frequent)
    monkeypatch.setattr(rp, "SHARD_PASSAGES", 50)
    rng = random.Random(3)
    text = lambda n: [rng.choice(["a", "B", "b", "é", "long-word", "x"]) + str(rng.randint(0, 40)) for _ in range(n)]
    shared = text(60)
    docs = [(i, " ".join(text(rng.randint(0, 80)) + shared[rng.randint(0, 30) :] + text(9))) for i in range(60)]
    docs += [(100 + i, "\n ".join(shared)) for i in range(30)] + [(-5, " ".join(["again"] * 70)), (200, " ".join(["again"] * 45))]
    frame = spark.createDataFrame([(i, t, 1) for i, t in docs], SCHEMA).repartition(5)
    got = rp.remove_repeated_passages(frame, window=window)
    assert sorted(tuple(r) for r in got.collect()) == plain(docs, window)


def test_odd_rows(spark):
    text = " ".join(str(i) for i in range(30))
    rows = [(1, None), (2, ""), (3, " \t\n"), (4, text), (4, text), (5, text), (6, "0 1 2"), (None, "9 " + text), (None, "9 " + text)]
    got = rp.remove_repeated_passages(spark.createDataFrame([(i, t, 0) for i, t in rows], SCHEMA)).collect()
    left = sorted((r["doc_id"] or 0, r["n_words"], r["n_removed"]) for r in got)
    assert left == [(0, 31, 0), (0, 31, 0), (1, 0, 0), (2, 0, 0), (3, 0, 0), (4, 30, 30), (4, 30, 30), (5, 30, 30), (6, 3, 0)]
    assert rp.remove_repeated_passages(spark.createDataFrame([], SCHEMA)).count() == 0


def test_marks_hold_every_key(spark):
    keys = np.random.default_rng(0).integers(-(2**63), 2**63 - 1, 20_000)
    marks = mark(spark.createDataFrame([(int(k),) for k in keys[:10_000]], "key long"), 10_000)
    assert marked(marks, keys[:10_000]).all()
    assert marked(marks, keys[10_000:]).mean() < 0.2
