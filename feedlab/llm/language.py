"""Language identification by known words, with character n-grams for unseen ones.

The model holds log frequencies per language of words and of character
n-grams.  A text is scored word by word.  A word the model knows adds its log
frequency in each language.  For an unseen word, the longest known n-gram at
each of its characters stands in, from four characters down to one.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlab.llm.words import Alphabet, alphabet, distinct_words, in_slices, mix, range_hashes, text_bytes

NOT_LETTERS = bytes(i for i in range(128) if not chr(i).isalpha())
LONGEST_GRAM = 4
UNKNOWN = "und"

UNSEEN = 0.01
"""Share of a language's words left to those that its sample lacks; equal for all, so that small samples gain nothing."""


class LanguageModel(NamedTuple):
    """Log frequencies of the words (size 0) and of the n-grams of each size, by sorted key."""

    languages: list[str]
    keys: list[np.ndarray]
    log_share: list[np.ndarray]


def train_language_model(
    docs: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    max_docs: int = 10_000,
    max_entries: int = 20_000,
) -> LanguageModel:
    """Learn from labelled texts; rows with a null text or language are passed over.

    Every language is learned from a random sample of about ``max_docs`` of its
    own texts, and gives the model its ``max_entries`` most frequent words and as
    many n-grams of each size.  So a rare language loses nothing to common ones,
    and what reaches the driver and the executors grows with the languages only.
    Without any labelled row, the model has no language.
    """
    labelled = docs.select(F.col(text_col).cast("string").alias("text"), F.col(lang_col).cast("string").alias("lang"))
    labelled = labelled.where("text is not null and lang is not null")
    part = labelled.groupBy("lang").agg((F.lit(1_000_000.0) * max_docs / F.count("*")).alias("part"))
    # One row per language, all of which the model names anyway.
    sample = labelled.join(F.broadcast(part), "lang").where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < F.col("part"))
    counts = sample.select("text", "lang").mapInArrow(_count_entries, "lang string, size int, key long, n long")
    totals = counts.groupBy("size", "key", "lang").agg(F.sum("n").alias("n"))
    frequent = Window.partitionBy("size", "lang").orderBy(F.desc("n"), "key")
    by_key = (
        totals.withColumn("place", F.row_number().over(frequent))
        .groupBy("size", "key")
        .agg(F.min("place").alias("place"), F.collect_list(F.struct("lang", "n")).alias("by_lang"))
        .where(F.col("place") <= max_entries)
    )
    rows = [[] for _ in range(LONGEST_GRAM + 1)]
    for row in by_key.collect():
        rows[row["size"]].append(row)
    languages = sorted({lang for part in rows for row in part for lang, _ in row["by_lang"]})
    column = {lang: i for i, lang in enumerate(languages)}
    keys, log_share = [], []
    for part in rows:
        part = sorted(part, key=lambda row: row["key"] % (1 << 64))
        table = np.zeros((len(part), len(languages)))
        for i, row in enumerate(part):
            for lang, n in row["by_lang"]:
                table[i, column[lang]] = n
        keys.append(np.array([row["key"] for row in part], np.int64).view(np.uint64))
        share = table / np.maximum(table.sum(axis=0), 1)
        log_share.append(np.log((1 - UNSEEN) * share + UNSEEN / max(len(part), 1)))
    return LanguageModel(languages, keys, log_share)


def identify_language(
    docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per row of ``docs``: ``doc_id, lang_pred, score``.

    ``score`` is the probability of the language among those of the model.  A
    text that is null or has no letter gets ``und`` with score 0; equal scores
    go to the first language in alphabetical order.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return texts.mapInArrow(
        lambda batches: _identify(batches, model), "doc_id long, lang_pred string, score double"
    )


def _letters() -> Alphabet:
    return alphabet(NOT_LETTERS, fold_case=True)


def _grams(strings: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """From long to short: size, number of the starting character, its word, and the n-gram's key.

    N-grams at the start or end of a word differ from equal ones elsewhere.
    """
    data, bounds = text_bytes(strings)
    char = np.flatnonzero((data & 0xC0) != 0x80)
    word = np.searchsorted(bounds, char, "right") - 1
    stop = np.append(char, len(data))
    last = np.searchsorted(char, bounds[1:])
    value = _letters().value
    opens = char == bounds[word]
    for size in range(LONGEST_GRAM, 0, -1):
        at = np.flatnonzero(np.arange(len(char)) + size <= last[word])
        edge = opens[at] * np.uint64(1) + (at + size == last[word[at]]) * np.uint64(2)
        key = np.empty(len(at), np.uint64)
        for low in range(0, len(at), 1 << 16):  # in blocks, for the tables of range_hashes
            part = at[low : low + (1 << 16)]
            start, end = char[part], stop[part + size]
            key[low : low + len(part)] = range_hashes(data[start[0] : end[-1]], value, start - start[0], end - start[0])
        yield size, at, word[at], mix(key + edge)


def _count_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in in_slices(batches):
        langs = batch.column("lang").to_numpy(zero_copy_only=False)
        for lang in np.unique(langs.astype(str)):
            texts = batch.column("text").filter(pa.array(langs == lang))
            found, strings, keys, which = distinct_words(texts, _letters())
            if not len(keys):
                continue
            times = np.bincount(which)
            entries = [(0, keys, times)]
            for size, _, word, gram in _grams(strings):
                gram, which = np.unique(gram, return_inverse=True)
                entries.append((size, gram, np.bincount(which, weights=times[word]).astype(np.int64)))
            for size, key, n in entries:
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(key)), pa.array(np.full(len(key), size, np.int32)), pa.array(key.view(np.int64)), pa.array(n)],
                    ["lang", "size", "key", "n"],
                )


def _look_up(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Place of each wanted key among the sorted keys, and whether it is there."""
    if not len(keys):
        return np.zeros(len(wanted), np.int64), np.zeros(len(wanted), bool)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


def _word_scores(strings: pa.Array, keys: np.ndarray, model: LanguageModel) -> np.ndarray:
    at, known = _look_up(model.keys[0], keys)
    scores = np.zeros((len(keys), len(model.languages)))
    scores[known] = model.log_share[0][at[known]]
    unseen = np.flatnonzero(~known)
    if not len(unseen):
        return scores
    total, n = np.zeros((len(unseen), len(model.languages))), np.zeros(len(unseen))
    done = None
    for size, char, word, gram in _grams(strings.take(pa.array(unseen))):
        if done is None:
            done = np.zeros(int(strings.take(pa.array(unseen)).nbytes) + 1, bool)
        at, known = _look_up(model.keys[size], gram)
        known &= ~done[char]
        done[char[known]] = True
        for lang in range(total.shape[1]):
            total[:, lang] += np.bincount(word[known], weights=model.log_share[size][at[known], lang], minlength=len(unseen))
        n += np.bincount(word[known], minlength=len(unseen))
    scores[unseen] = total / np.maximum(n, 1)[:, None]
    return scores


def _identify(batches: Iterator[pa.RecordBatch], model: LanguageModel) -> Iterator[pa.RecordBatch]:
    names = np.array([*model.languages, UNKNOWN], dtype=object)
    for batch in in_slices(batches):
        column = batch.column("text")
        found, strings, keys, which = distinct_words(column, _letters())
        total = np.zeros((len(column), max(1, len(model.languages))))
        if model.languages:
            scores = _word_scores(strings, keys, model)
            for lang in range(len(model.languages)):
                total[:, lang] = np.bincount(found.text, weights=scores[which, lang], minlength=len(column))
        best = total.argmax(axis=1)
        score = 1 / np.exp(total - total.max(axis=1, keepdims=True)).sum(axis=1)
        nothing = ~_has_letter(column) if model.languages else np.ones(len(column), bool)
        best[nothing], score[nothing] = len(model.languages), 0.0
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(names[best], pa.string()), pa.array(score)], ["doc_id", "lang_pred", "score"]
        )


def _has_letter(column: pa.Array) -> np.ndarray:
    data, bounds = text_bytes(column)
    ascii_letter = np.zeros(256, bool)
    ascii_letter[[i for i in range(128) if chr(i).isalpha()]] = True
    seen = np.concatenate(([0], np.cumsum(ascii_letter[data])))
    out = seen[bounds[1:]] > seen[bounds[:-1]]
    for i in np.flatnonzero(~out):
        out[i] = any(c.isalpha() for c in column[int(i)].as_py() or "")
    return out
