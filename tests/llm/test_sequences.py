"""Mixing, packing, chat formatting and embeddings on small made-up inputs."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from feedlab.llm.chat import CONTROLS, escape, format_conversations, locate_turns, marked_turns, read_back, unescape
from feedlab.llm.embeddings import _encode, learn_codes, near_duplicate_vectors
from feedlab.llm.mixture import count_words, mix_sources, split_budget
from feedlab.llm.packing import best_fit, pack_documents
from feedlab.llm.queries import sequence_packing, source_mixture


def test_shortages_go_to_siblings_before_other_branches():
    supply = {("a", "x"): 10, ("a", "y"): 100, ("b", "z"): 100}
    weights = {("a",): 1, ("b",): 1, ("a", "x"): 1, ("a", "y"): 1}
    assert split_budget(supply, weights, 80) == {("a", "x"): 10, ("a", "y"): 30, ("b", "z"): 40}
    assert sum(split_budget(supply, weights, 1000).values()) == 210
    assert split_budget({}, {}, 5) == {}


def test_mixture_meets_its_weights(spark):
    rows = [(i, "w " * (i % 7 + 1), "big" if i % 10 else "small", "epoch0") for i in range(6000)] + [(None, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, leaf string")
    got = mix_sources(docs, ["source"], {("big",): 0.5, ("small",): 0.5}, budget_share=0.4, max_epochs=3)
    assert got.columns == [*docs.columns, "epoch"]
    total = docs.agg(F.sum(count_words(F.col("text")))).first()[0]
    tokens = {r.source: r.n for r in got.groupBy("source").agg(F.sum(count_words(F.col("text"))).alias("n")).collect()}
    for source in ("big", "small"):
        assert 0 <= tokens[source] - 0.2 * total <= 7
    epochs = got.where("source = 'small'").groupBy("doc_id").agg(F.count("*").alias("n"), F.countDistinct("epoch").alias("e"))
    assert {(r.n, r.e) for r in epochs.collect()} <= {(1, 1), (2, 2), (3, 3)}
    assert mix_sources(docs.limit(0), ["source"], {}).isEmpty()


def test_sources_of_a_domain_weigh_the_same_and_short_ones_are_repeated(spark, tmp_path):
    sizes = {"src0": 300, "src4": 100, "src8": 10, "src1": 200, "src2": 200, "src3": 200}
    names = [name for name, n in sizes.items() for _ in range(n)]
    rows = [(i, "w " * 10, "en", name) for i, name in enumerate(names)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").write.parquet(f"{tmp_path}/documents.parquet")
    got = source_mixture(spark, str(tmp_path)).groupBy("source").agg(F.sum("n_tokens").alias("n"), F.max("epoch").alias("epoch"))
    found = {r.source: (r.n, r.epoch) for r in got.collect()}
    # src8 gives all it has three times; the rest of its share goes to the other two of its domain.
    assert {source: epoch for source, (_, epoch) in found.items()} == {"src0": 0, "src4": 1, "src8": 2, "src1": 1, "src2": 1, "src3": 0}
    expected = {"src0": 1870, "src4": 1870, "src8": 300, "src1": 3030, "src2": 2020, "src3": 1010}
    assert all(0 <= found[source][0] - n <= 10 for source, n in expected.items())


def plain_best_fit(items, capacity, max_per_source):
    bins = []
    chosen = []
    for size, source, cluster in items:
        fits = [
            (capacity - sum(i[0] for i in own) - size, number)
            for number, own in enumerate(bins)
            if sum(i[0] for i in own) + size <= capacity
            and cluster not in [i[2] for i in own if i[2]]
            and sum(i[1] == source for i in own) < max_per_source
        ]
        number = min(fits)[1] if fits else len(bins)
        bins += [[]] * (not fits)
        bins[number] = [*bins[number], (size, source, cluster)]
        chosen.append(number)
    return chosen


@given(st.lists(st.tuples(st.integers(1, 20), st.integers(0, 2), st.integers(0, 3)), max_size=60))
def test_best_fit_matches_a_plain_search(items):
    items = sorted(((size, 1 << source, cluster and 1 << cluster) for size, source, cluster in items), reverse=True)
    assert best_fit(items, 20, 2) == plain_best_fit(items, 20, 2)


def test_packing_keeps_every_token_once(spark):
    sizes = [0, 5, 100, 101, 250, None, *range(1, 90)]
    rows = [(i, n, f"s{i % 3}", "same" if i % 4 == 0 else None) for i, n in enumerate(sizes)] + [(7, 1, None, None)] * 2
    docs = spark.createDataFrame(rows, "doc_id long, n int, source string, grp string")
    got = pack_documents(docs, F.col("n"), F.col("grp"), capacity=100, max_per_source=2).collect()
    assert sum(r.n_tokens for r in got) == sum(n or 0 for _, n, _, _ in rows)
    by_bin: dict = {}
    for r in got:
        by_bin.setdefault(r.bin_id, []).append(r)
    assert {r.doc_id for r in by_bin.pop(None)} == {0, 5}
    for own in by_bin.values():
        assert sum(r.n_tokens for r in own) <= 100
        assert sum(r.doc_id % 4 == 0 for r in own) <= 1
    assert sorted((r.piece, r.first_token, r.n_tokens) for r in got if r.doc_id == 4) == [(0, 0, 100), (1, 100, 100), (2, 200, 50)]


def test_edited_copies_never_share_a_sequence(spark, tmp_path):
    # Made-up documents: one text and its copies with one word changed, two of them under one id, and unrelated ones.
    copies = [" ".join(f"edit{i}" if at == i * 10 else f"word{at}" for at in range(200)) for i in range(6)]
    others = [" ".join(f"other{i}x{at}" for at in range(200)) for i in range(6)]
    rows = [(min(i, 4), text, f"s{i}") for i, text in enumerate(copies)] + [(10 + i, text, f"s{i}") for i, text in enumerate(others)]
    spark.createDataFrame(rows, "doc_id long, text string, source string").write.parquet(f"{tmp_path}/documents.parquet")
    got = sequence_packing(spark, str(tmp_path)).collect()
    assert len(got) == len(rows)
    assert len({r.bin_id for r in got if r.doc_id < 10}) == len(copies)
    assert len({r.bin_id for r in got}) == len(copies)


@given(st.lists(st.sampled_from([*CONTROLS, "\\", "<", "[", "x", "/s>"]), max_size=12).map("".join))
def test_escaping_is_reversible_and_leaves_no_control_string(text):
    assert unescape(escape(text)) == text
    assert not any(control in escape(text) for control in CONTROLS)


def test_turns_are_located_and_rewritten_history_is_detected():
    talk = [("user", "hi"), ("assistant", ""), ("user", "<|end|>")]  # made up for the test
    text, spans, rewrites = locate_turns(talk, marked_turns)
    assert not rewrites
    assert [unescape(text[s["text_start"] : s["text_stop"]]) for s in spans] == ["hi", "", "<|end|>"]
    only_last = lambda messages: "".join(f"[{t}]" if m == len(messages) - 1 else "[]" for m, (_, t) in enumerate(messages))
    _, spans, rewrites = locate_turns(talk, only_last)
    assert rewrites and spans[0]["start"] is None


def test_conversations_read_back(spark):
    # Made-up turns: out of order, with nulls and a repeated row.
    rows = [(1, 1, "assistant", "b\n"), (1, 0, "user", None), (1, 1, "assistant", "b\n"), (2, None, None, "é")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {r.conv_id: r for r in read_back(format_conversations(turns)).collect()}
    assert (got[1].n_turns, got[1].loss_chars, got[2].n_turns, got[2].loss_chars) == (3, 4, 1, 0)
    assert read_back(format_conversations(turns.limit(0))).isEmpty()


def test_embeddings_match_all_pairs(spark):
    random = np.random.default_rng(5)
    base = random.normal(size=(60, 16))
    vectors = np.concatenate([base, base[:20] + random.normal(scale=0.1, size=(20, 16)), base[:5] * 1e200])
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [None, [0.0] * 16, [math.nan] * 16, [math.inf] + [0.0] * 15, [None] + [1.0] * 15, [], [1.0]]
    rows += [(1000 + i, v) for i, v in enumerate(odd)]
    got = {r.vec_id: r for r in near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    unit = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.95).sum(axis=1) - 1
    assert len(got) == len(rows)
    assert sum(got[i].n_links for i in range(len(vectors))) >= 0.9 * links.sum()
    assert all(got[i].n_links <= links[i] for i in range(len(vectors)))
    assert all(got[1000 + i].n_links == 0 and got[1000 + i].kept for i in range(len(odd)))


@pytest.mark.parametrize("lean", [0.0, 1.5, 2.0])
def test_links_are_found_when_all_vectors_lean_one_way(lean):
    random = np.random.default_rng(7)
    common = np.full(64, lean / 8)
    base = common + random.normal(scale=1 / 8, size=(4000, 64))
    near = base + random.normal(scale=0.0402 * np.linalg.norm(base, axis=1)[:, None], size=base.shape)
    unit = lambda v: v / np.linalg.norm(v, axis=1, keepdims=True)
    linked = (unit(base) * unit(near)).sum(axis=1) >= 0.95
    for n_vectors in (12_000, 10_000_000):
        codes = learn_codes(base, n_vectors, 0.95)
        parts = []
        for vectors in (base, near):
            lists = pa.array(vectors.tolist(), pa.list_(pa.float64()))
            batch = pa.RecordBatch.from_arrays([pa.array(range(len(vectors))), lists], ["vec_id", "vector"])
            parts.append(next(_encode(iter([batch]), codes)).column("code").flatten().to_numpy().reshape(len(vectors), -1))
        met = (parts[0] == parts[1]).any(axis=1)
        assert linked.sum() > 1000 and met[linked].mean() >= 0.99


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_no_usable_embedding(spark, rows):
    got = near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>"))
    assert [tuple(r) for r in got.collect()] == [(i, 0, i, True) for i, _ in rows]
