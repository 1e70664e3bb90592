"""Document operators against brute force on small made-up texts, odd rows included."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from feedlab.llm import boilerplate
from feedlab.llm.boilerplate import remove_boilerplate
from feedlab.llm.components import connected_components
from feedlab.llm.language import identify_language, train_language_model
from feedlab.llm.licenses import NOTICES, PHRASES, TEXTS, scan_licenses
from feedlab.llm.near_duplicates import BLOCK_DOCS, near_duplicates
from feedlab.llm.quality import RULES, best_order, judge_quality
from feedlab.llm.toxicity import label_model, toxicity_score, train_toxicity_model

SCHEMA = "doc_id long, text string, source string, row string, cut string"
ODD = [None, "", " ", "\n\n", "é", "a b", "A B", "x " * 30_000]


def prose(seed: int, n: int) -> list[str]:
    random.seed(seed)
    return [random.choice("alpha beta gamma delta epsilon zeta eta theta iota kappa".split()) + str(random.randrange(300)) for _ in range(n)]


def table(spark, texts, sources=None):
    rows = [(i, text, (sources or ["s"] * len(texts))[i], None, "x") for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def near_texts() -> list[str | None]:
    """Made-up documents: groups of a text and its copies with words replaced, and the odd texts twice."""
    texts: list[str | None] = [*ODD, *ODD]
    for group in range(12):
        base = prose(group, 120)
        for copy in range(6):
            words = list(base)
            for at in random.sample(range(120), copy):
                words[at] = f"edit{random.randrange(10**6)}"
            texts.append(" ".join(words))
    return texts


def brute_components(texts, size, percent):
    def shingles(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()

    sets = [shingles(t) for t in texts]
    component = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                old, new = max(component[i], component[j]), min(component[i], component[j])
                component = [new if c == old else c for c in component]
    return {i: (len(s), component[i], component[i] == i) for i, s in enumerate(sets)}


def test_near_duplicates_match_all_pairs(spark):
    texts = near_texts()
    for size, percent in ((3, 85), (5, 80)):
        got = near_duplicates(table(spark, texts), shingle_words=size, percent=percent).collect()
        assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == brute_components(texts, size, percent)


def test_a_group_larger_than_a_block_is_one_component(spark):
    base = prose(1, 60)
    texts = [" ".join([*base, f"end{i}"]) for i in range(BLOCK_DOCS * 2 + 10)]
    got = near_duplicates(table(spark, texts), shingle_words=3, percent=85)
    assert {r.component_id for r in got.select("component_id").distinct().collect()} == {0}


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 90), (5, 5), (None, 3)], "a long, b long")
    got = {r.node: r.component for r in connected_components(links).collect()}
    assert got == dict.fromkeys(range(1, 41), 0) | {100: 90}


def test_license_phrases_and_notices(spark):
    filler = " ".join(prose(3, 50))
    notice = "Redistribution and use in source or binary forms, with or without any modification, are permitted provided that the following conditions are met"
    texts = [*ODD, f"{filler} MIT License, mit\nlicense. GNU General Public License", f"{filler} {notice} {filler}", "general public", "mit licenses"]
    got = {r.doc_id: r for r in scan_licenses(table(spark, texts)).collect()}
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower())
        assert got[i].n_words == len(words)
    assert tuple(got[8])[2:] == (3, 50, 55, "gpl,mit", "gpl,mit", 1.0)
    assert got[9].labels == "bsd" and got[9].n_phrases == 0 and 0.7 < got[9].score < 1
    assert all(got[i].labels == "" and got[i].score == 0 for i in (*range(8), 10, 11))


def brute_licenses(text):
    """Base places and all labels, by trying every band of diagonals in plain Python."""
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower())
    starts, labels = [], set()
    for phrase, label in PHRASES.items():
        size = len(phrase.split())
        here = [i for i in range(len(words)) if words[i : i + size] == phrase.split()]
        starts += here
        labels |= {label} if here else set()
    for notice, label in (NOTICES | TEXTS).items():
        pairs = list(zip(notice.split(), notice.split()[1:]))
        votes = {(i - j, j) for i, pair in enumerate(zip(words, words[1:])) for j, own in enumerate(pairs) if pair == own}
        reach = min(8, (len(pairs) + 1) // 2)
        for first in {d for d, _ in votes}:
            if len({j for d, j in votes if first <= d <= first + reach}) >= 0.8 * len(pairs):
                labels.add(label)
    return len(starts), min(starts, default=None), max(starts, default=None), ",".join(sorted(labels))


def test_licenses_match_brute_force(spark):
    """Made-up texts with notices and whole licenses, some words of them changed, added or left out."""
    texts = [*ODD, "All rights reserved. All rights reserved.", "licensed under new the creative commons attribution", "rights reserved, all rights"]
    random.seed(5)
    for notice in (NOTICES | TEXTS | PHRASES):
        for edits in (0, 1, 3, 12):
            words = notice.split()
            for _ in range(edits):
                at = random.randrange(len(words))
                words[at : at + random.randrange(2)] = random.choice([[], ["the"], ["new"], ["of", "this"]])
            texts.append(" ".join(prose(edits, 9) + words + prose(edits, 5) + words[: len(words) // 2]))
    got = {r.doc_id: r for r in scan_licenses(table(spark, texts)).collect()}
    for i, text in enumerate(texts):
        assert (got[i].n_phrases, got[i].first_word, got[i].last_word, got[i].labels) == brute_licenses(text), text
    assert [got[len(ODD) + i].labels for i in range(3)] == ["proprietary", "cc-by", ""]


def test_quality_counts_match_brute_force(spark):
    repeated = "a line\n a line\na line\n\n\nx $ y $ z\n" + "one two three " * 40
    texts = [*ODD, repeated, " ".join(prose(2, 90)) + " the of und"]
    got = {r.doc_id: r for r in judge_quality(table(spark, texts)).collect()}
    for i, text in enumerate(texts):
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        seen = Counter(zip(words, words[1:], words[2:]))
        inside = {j + k for j, w in enumerate(zip(words, words[1:], words[2:])) if seen[w] > 1 for k in range(3)}
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        failed = len(words) < 50 or 100 * len(inside) > 50 * len(words)
        expected = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(inside), failed)
        assert tuple(got[i])[1:7] == expected
    assert got[9].kept and not got[8].kept


def test_rule_order_does_not_change_the_verdict(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    kept = [{r.doc_id for r in judge_quality(docs, rules=rules).where("kept").collect()} for rules in (RULES, RULES[::-1])]
    assert kept[0] == kept[1] and kept[0]


def test_rules_are_ranked_on_the_texts_that_reach_them():
    """Rule 1 rejects most texts of all, but none that rule 0 of the first stage and rule 2 leave over."""
    failed = np.array([[1, 1, 0, 0]] * 6 + [[0, 1, 1, 0]] * 2 + [[0, 0, 1, 0]] * 2 + [[0, 0, 0, 1]] + [[0, 0, 0, 0]], bool)
    assert best_order(failed, np.array([1.0, 1.0, 1.0, 1.0]), [1, 3]) == [[0], [2, 3, 1]]
    assert best_order(failed, np.array([1.0, 1.0, 9.0, 1.0]), [1, 3]) == [[0], [1, 3, 2]]
    assert best_order(failed[:0], np.zeros(4), [1, 3]) == [[0], [1, 2, 3]]


def test_boilerplate_keeps_the_first_occurrence(spark):
    texts = [f"own {i}\nmenu  home\n\nown {i}" for i in range(12)] + ["menu  home", "few\nsites", "few\nsites", None, ""]
    sites = [f"site{i}" for i in range(12)] + ["site0", "a", "b", None, "c"]
    got = remove_boilerplate(table(spark, texts, sites), min_sites=12)
    assert got.columns == ["doc_id", "text", "source", "row", "cut", "n_removed_lines"]
    rows = {r.doc_id: (r.text, r.n_removed_lines) for r in got.collect()}
    assert rows[0] == (texts[0], 0)
    assert rows[1] == ("own 1\n\nown 1", 1)
    assert rows[12] == ("", 1)
    assert [rows[i] for i in range(13, 17)] == [(t, 0) for t in texts[13:]]
    assert remove_boilerplate(table(spark, texts, sites), min_sites=13).where("n_removed_lines > 0").isEmpty()


@pytest.mark.parametrize("frequent", [0, 2, 1000])
def test_boilerplate_matches_brute_force(spark, monkeypatch, frequent):
    """Made-up pages with lines of every spread, whichever of them are looked up by broadcast."""
    monkeypatch.setattr(boilerplate, "FREQUENT", frequent)
    random.seed(5)
    texts = ["\n".join(f"line {int(random.paretovariate(0.5))}" for _ in range(12)) for _ in range(150)]
    sites = [f"site{min(int(random.expovariate(0.2)), 20)}" for _ in texts]
    spread, first = {}, {}
    for i, text in enumerate(texts):
        for at, line in enumerate(text.split("\n")):
            spread.setdefault(line, set()).add(sites[i])
            first.setdefault(line, (i, at))
    expected = [
        "\n".join(line for at, line in enumerate(text.split("\n")) if len(spread[line]) < 6 or first[line] == (i, at))
        for i, text in enumerate(texts)
    ]
    got = {r.doc_id: r.text for r in remove_boilerplate(table(spark, texts, sites), min_sites=6).collect()}
    assert [got[i] for i in range(len(texts))] == expected != texts


def test_language_of_held_out_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    held_out = F.col("doc_id") % 4 == 0
    model = train_language_model(docs.where(~held_out))
    right = identify_language(docs.where(held_out), model).join(docs, "doc_id").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")))
    assert right.first()[0] > 0.97
    got = identify_language(table(spark, [None, "", "12 – 7", "the"]), model).collect()
    assert [r.lang_pred for r in got] == ["und", "und", "und", "en"]
    assert train_language_model(docs.limit(0)).languages == []


def test_a_rare_language_keeps_its_words(spark):
    """One text in a hundred is in a made-up language that shares its letters with the common one."""

    def text(seed, first):
        random.seed(seed)
        return " ".join(first + random.choice("aeiou") + random.choice("lmnrst") + str(random.choice("aeiou")) for _ in range(60))

    rows = [(i, text(i, "k" if i % 100 else "p") + " a la", "rare" if i % 100 == 0 else "common") for i in range(1200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = train_language_model(docs.where("doc_id < 1000").union(spark.createDataFrame([(1, "x", None), (2, None, "rare")], docs.schema)), max_entries=200)
    got = identify_language(docs.where("doc_id >= 1000"), model).collect()
    assert {r.doc_id: r.lang_pred for r in got} == {i: lang for i, _, lang in rows if i >= 1000}


def test_toxicity_of_held_out_documents(spark, sf001):
    root = sf001.removesuffix("sf0.01") + "sf0.1"
    docs, labels = (spark.read.parquet(f"{root}/{name}.parquet") for name in ("documents", "labels"))
    held_out = F.col("doc_id") % 5 == 0
    model = train_toxicity_model(docs, labels.where(~held_out))
    scored = docs.where(held_out).join(labels, "doc_id").withColumn("hit", toxicity_score(model, F.col("text")) >= 0.5)
    rate = {r.toxic: r.rate for r in scored.groupBy("toxic").agg(F.avg(F.col("hit").cast("int")).alias("rate")).collect()}
    assert rate[1] > 0.75 and rate[0] < 0.02
    odd = table(spark, [None, "", "fine"]).select(toxicity_score(model, F.col("text")).alias("s")).collect()
    assert all(0 <= r.s < 0.5 for r in odd)


def test_label_model_recovers_accuracies_from_votes_alone():
    """Made-up voters of known accuracy; the worst one comes seven times and would win a plain majority."""
    rng = np.random.default_rng(0)
    toxic = rng.random(6000) < 0.2
    accuracy = np.array([0.95, 0.9, 0.85, 0.8, 0.9, 0.85, 0.75])
    right = rng.random((6000, 7)) < accuracy
    votes = np.where(rng.random((6000, 7)) < 0.5, np.where(right == toxic[:, None], 1, -1), 0)
    votes = np.column_stack([votes, np.repeat(votes[:, 6:], 6, axis=1)])
    found = label_model(votes)
    assert np.abs(found.accuracy[:7] - accuracy).max() < 0.04 and np.ptp(found.accuracy[6:]) < 1e-9
    assert ((found.toxic >= 0.5) == toxic).mean() > ((votes.sum(axis=1) > 0) == toxic).mean() + 0.1
    assert len(label_model(votes[:0]).toxic) == 0


@pytest.mark.parametrize("operator", [near_duplicates, scan_licenses, judge_quality, remove_boilerplate])
def test_empty_tables_give_empty_results(spark, operator):
    assert operator(spark.createDataFrame([], SCHEMA)).isEmpty()
