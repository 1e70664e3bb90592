"""Quality rules applied as a short-circuit cascade.

A rule looks at a batch of texts and says which ones fail.  A text is kept
when no rule fails it, so the order of the rules changes the cost and never
the result.  Before the run, every rule is timed on a sample of texts; the
rules then run in order of texts rejected per second, each one only on the
texts that all rules before it have passed.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlab.llm.words import SPACES, alphabet, in_slices, mix, text_bytes, windows, words

SYMBOLS = b"#*$%&|<>"
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

COMMON_WORDS = {
    "en": "the of and to in is that for with on was are be this",
    "de": "der die und das den in von zu mit ist nicht ein sich auf",
    "fr": "le la les de des et en un une est que pour dans qui",
    "es": "el la los de que y en un una es por con para del",
}
"""Words that running text in each language can hardly avoid."""


class Rule(NamedTuple):
    """``fails(texts, counts)`` gives a boolean per text; ``counts`` holds the columns of COUNTS."""

    name: str
    fails: Callable[[pa.Array, dict[str, np.ndarray]], np.ndarray]


def _number_words(texts: pa.Array, counts: dict[str, np.ndarray]) -> np.ndarray:
    data, _ = text_bytes(texts)
    letter = np.zeros(256, bool)
    letter[ord("a") : ord("z") + 1] = letter[ord("A") : ord("Z") + 1] = letter[128:] = True
    found = words(texts, alphabet(SPACES))
    seen = np.concatenate(([0], np.cumsum(letter[data])))
    bare = seen[found.stop] == seen[found.start]
    return _per_text(bare, found.bounds) > 0.3 * counts["n_words"]


def _no_common_words(texts: pa.Array, counts: dict[str, np.ndarray]) -> np.ndarray:
    letters = alphabet(SPACES + b".,;:!?\"'()", fold_case=True)
    known = np.unique(words(pa.array([" ".join(COMMON_WORDS.values())]), letters).key)
    found = words(texts, letters)
    return _per_text(np.isin(found.key, known), found.bounds) < 2


def _cut_lines(texts: pa.Array, counts: dict[str, np.ndarray]) -> np.ndarray:
    data, _ = text_bytes(texts)
    lines = words(texts, alphabet(b"\n"))
    dots = lines.stop - lines.start >= 3
    for back in (1, 2, 3):
        dots &= data[np.maximum(lines.stop - back, 0)] == ord(".")
    return _per_text(dots, lines.bounds) > 0.3 * np.diff(lines.bounds)


def _share(part: str, whole: str, most: float) -> Callable[[pa.Array, dict[str, np.ndarray]], np.ndarray]:
    return lambda texts, counts: counts[part] > most * counts[whole]


BASE_RULES = (
    Rule("few_words", lambda texts, counts: counts["n_words"] < 50),
    Rule("repetition", _share("n_repeat_words", "n_words", 0.5)),
)
RULES = (
    Rule("symbols", _share("n_symbols", "n_words", 0.1)),
    Rule("long_words", _share("word_chars", "n_words", 15)),
    Rule("short_words", lambda texts, counts: counts["word_chars"] < 2 * counts["n_words"]),
    Rule("numbers", _number_words),
    Rule("no_common_words", _no_common_words),
    Rule("cut_lines", _cut_lines),
)


def judge_quality(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    rules: Sequence[Rule] = RULES,
    sample_docs: int = 2000,
) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, the columns of COUNTS, ``base_failed`` and ``kept``.

    ``n_words`` and ``word_chars`` count space-separated words and their
    characters, ``n_symbols`` the characters of SYMBOLS, ``n_dup_lines`` the
    lines with a word that repeat an earlier line, and ``n_repeat_words`` the
    words inside 3-word windows that occur more than once in the text.
    ``base_failed`` says whether a rule of BASE_RULES fails, ``kept`` that
    neither these nor ``rules`` do.  A null text is an empty one, which fails.
    At most about ``sample_docs`` texts are timed to order the rules.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    ordered = order_rules(texts, (BASE_RULES, rules), sample_docs)
    schema = "doc_id long, " + ", ".join(f"{c} long" for c in COUNTS) + ", base_failed boolean, kept boolean"
    return texts.mapInArrow(lambda batches: _judge(batches, ordered), schema)


def order_rules(texts: DataFrame, stages: Sequence[Sequence[Rule]], sample_docs: int) -> list[list[Rule]]:
    """The rules of each stage, ordered by :func:`best_order` on a sample."""
    part = min(1.0, sample_docs / max(texts.count(), 1))
    sample = texts.select("text").sample(part, seed=0)
    tried = sample.mapInArrow(lambda batches: _try_rules(batches, stages), "failed array<boolean>, seconds array<double>")
    trials = tried.collect()  # a flag for each rule and sampled text
    n_rules = sum(map(len, stages))
    failed = np.array([flag for trial in trials for flag in trial["failed"]], bool).reshape(-1, n_rules)
    seconds = np.array([trial["seconds"] for trial in trials]).reshape(-1, n_rules).sum(axis=0)
    order = best_order(failed, seconds, [len(stage) for stage in stages])
    every = [rule for stage in stages for rule in stage]
    return [[every[i] for i in stage] for stage in order]


def best_order(failed: np.ndarray, seconds: np.ndarray, sizes: Sequence[int]) -> list[list[int]]:
    """Numbers of the rules of each stage, the next one always rejecting most per second of what is left.

    ``failed`` has a row per text and a column per rule, ``sizes`` the number of rules of each stage.
    """
    order, start = [], 0
    for size in sizes:
        waiting, stage = list(range(start, start + size)), []
        while waiting:
            gain = failed[:, waiting].sum(axis=0) / np.maximum(seconds[waiting], 1e-9)
            stage.append(waiting.pop(int(gain.argmax())))
            failed = failed[~failed[:, stage[-1]]]
        order.append(stage)
        start += size
    return order


def _fails(rule: Rule, texts: pa.Array, counts: dict[str, np.ndarray], among: np.ndarray) -> np.ndarray:
    return rule.fails(texts.take(pa.array(among)), {name: c[among] for name, c in counts.items()})


def _try_rules(batches: Iterator[pa.RecordBatch], stages: Sequence[Sequence[Rule]]) -> Iterator[pa.RecordBatch]:
    """Verdict and time of every rule on the texts that the stages before its own have passed."""
    for batch in in_slices(batches):
        texts = batch.column("text")
        counts = count_text(texts)
        passed, columns, seconds = np.arange(len(texts)), [], []
        for stage in stages:
            before = len(columns)
            for rule in stage:
                failed = np.zeros(len(texts), bool)
                began = time.perf_counter()
                failed[passed] = _fails(rule, texts, counts, passed)
                seconds.append(time.perf_counter() - began)
                columns.append(failed)
            passed = passed[~np.any([failed[passed] for failed in columns[before:]], axis=0)] if stage else passed
        lists = [pa.array([np.column_stack(columns).ravel()]), pa.array([seconds], pa.list_(pa.float64()))]
        yield pa.RecordBatch.from_arrays(lists, ["failed", "seconds"])


def _judge(batches: Iterator[pa.RecordBatch], stages: Sequence[Sequence[Rule]]) -> Iterator[pa.RecordBatch]:
    for batch in in_slices(batches):
        texts = batch.column("text")
        counts = count_text(texts)
        passed, verdicts = np.arange(len(texts)), []
        for stage in stages:
            for rule in stage:
                if len(passed):
                    passed = passed[~_fails(rule, texts, counts, passed)]
            verdicts.append(np.isin(np.arange(len(texts)), passed))
        base_passed, kept = verdicts
        columns = [batch.column("doc_id"), *(pa.array(counts[c]) for c in COUNTS), pa.array(~base_passed), pa.array(kept)]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", *COUNTS, "base_failed", "kept"])


def count_text(texts: pa.Array) -> dict[str, np.ndarray]:
    """The columns of COUNTS for a batch of texts."""
    data, bounds = text_bytes(texts)
    found = words(texts, alphabet(SPACES))
    chars = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))
    symbol = np.zeros(256, bool)
    symbol[list(SYMBOLS)] = True
    symbols = np.concatenate(([0], np.cumsum(symbol[data])))

    lines = words(texts, alphabet(b"\n"))
    with_word = np.searchsorted(found.start, lines.stop) > np.searchsorted(found.start, lines.start)
    line_text = lines.text[with_word]
    again = _seen_before(lines.key[with_word], line_text)

    window, whole = windows(found, 3)
    twice = np.zeros(len(window), bool)
    at = np.flatnonzero(whole)
    twice[at[_repeated(window[at], found.text[at])]] = True
    covered = twice.copy()
    covered[1:] |= twice[:-1]
    covered[2:] |= twice[:-2]
    n = len(texts)
    return {
        "n_words": np.diff(found.bounds),
        "word_chars": _per_text(chars[found.stop] - chars[found.start], found.bounds),
        "n_symbols": symbols[bounds[1:]] - symbols[bounds[:-1]],
        "n_dup_lines": np.bincount(line_text[again], minlength=n),
        "n_repeat_words": _per_text(covered, found.bounds),
    }


def _per_text(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    total = np.concatenate(([0], np.cumsum(values, dtype=np.int64)))
    return total[bounds[1:]] - total[bounds[:-1]]


def _in_text(key: np.ndarray, text: np.ndarray) -> np.ndarray:
    return mix(key ^ mix(text.astype(np.uint64) + np.uint64(1)))


def _seen_before(key: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Whether the same key stood earlier in the same text."""
    again = np.ones(len(key), bool)
    again[np.unique(_in_text(key, text), return_index=True)[1]] = False
    return again


def _repeated(key: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Whether the same key stands more than once in the same text."""
    key = _in_text(key, text)
    order = np.argsort(key)
    same = key[order][1:] == key[order][:-1]
    out = np.zeros(len(key), bool)
    out[order[1:][same]] = True
    out[order[:-1][same]] = True
    return out
