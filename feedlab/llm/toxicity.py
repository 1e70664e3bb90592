"""Toxicity scores learned by weak supervision.

1. Voters are found: words, and beginnings of words, that stand in toxic texts
   far more often than chance allows, and hardly in others.  They join a short list of known insults.
   A voter votes "toxic" on texts that hold its word, and abstains on others.
   A last voter votes "clean" on texts where all these are silent.
2. A generative label model looks at the votes alone.  It estimates how often
   each voter is right and how much voters repeat one another, and gives every
   text a probability of being toxic.  Labels choose the voters, but have no
   part in this step.
3. A linear classifier learns these probabilities from the texts' words and
   scores any text.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlab.llm.words import Alphabet, alphabet, distinct_words, in_slices, range_hashes, slice_bounds, text_bytes, words
from feedlab.plans.inputs import materialize

NOT_LETTERS = bytes(i for i in range(128) if not chr(i).isalpha())
STEMS = (4, 5, 6)
"""Lengths in bytes of the word beginnings that are looked at beside whole words."""

INSULTS = {
    "en": "idiot moron loser scum trash worthless stupid pathetic clown disgusting",
    "de": "arschloch dummkopf abschaum versager widerlich",
    "fr": "connard imbécile ordure minable salaud",
    "es": "idiota imbécil basura estúpido asqueroso",
}
"""Known insults by language: the voters that need no labels."""

MIN_PRECISION = 0.97
"""Share of a found word's texts that must be toxic."""

MIN_EVIDENCE = 30.0
"""Log-likelihood ratio (G) from which a word's tie with toxic texts is not taken for chance."""


class ToxicityModel(NamedTuple):
    """Weights of a linear classifier by sorted word key."""

    keys: np.ndarray
    weights: np.ndarray
    bias: float


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    max_docs: int = 20_000,
    max_words: int = 1_000,
) -> ToxicityModel:
    """Learn from the texts of ``docs`` that have a 0 or 1 in ``labels``.

    At most about ``max_docs`` labelled texts, picked by a hash of their id,
    are learned from, and ``max_words`` words are found; both bound what
    reaches the driver.  Without toxic labels only the known insults vote.
    """
    marked = labels.select(F.col(id_col).cast("long").alias("doc_id"), F.col(label_col).cast("int").alias("toxic"))
    marked = marked.where("doc_id is not null and toxic in (0, 1)")
    part = min(1.0, max_docs / max(marked.count(), 1))
    if part < 1:
        marked = marked.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(part * 1_000_000))
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    # The broadcast side has about max_docs rows of two numbers at any corpus size.
    sample = materialize(texts.join(F.broadcast(marked), "doc_id").select("text", "toxic"))
    found = _telling_words(sample, max_words)
    known = np.unique(words(pa.array([" ".join(INSULTS.values())]), _letters()).key)
    keys = np.unique(np.concatenate([known, found]))
    rows = sample.mapInArrow(lambda batches: _held_words(batches, keys), "held array<int>, toxic int").toArrow()
    votes = np.zeros((len(rows), len(keys)), np.float32)
    held = rows["held"].combine_chunks()
    votes[np.repeat(np.arange(len(rows)), held.value_lengths().to_numpy()), held.flatten().to_numpy()] = 1
    silent = np.where(votes.any(axis=1), 0, -1)
    return ToxicityModel(keys, *_fit_linear(votes, label_model(np.column_stack([votes, silent])).toxic))


def toxicity_score(model: ToxicityModel, text: Column) -> Column:
    """Score of a text from 0 to 1, high for toxic ones.

    Null and empty texts get the score of a text without any telling word.
    """

    @F.arrow_udf("double")
    def score(column: pa.Array) -> pa.Array:
        total = np.full(len(column), model.bias)
        for low, high in slice_bounds(column):
            text, at = _held(column[low:high], model.keys)
            total[low:high] += np.bincount(text, weights=model.weights[at], minlength=high - low)
        return pa.array(1 / (1 + np.exp(-np.clip(total, -30, 30))))

    return score(text.cast("string"))


class Labels(NamedTuple):
    """What a label model has learned: a probability per text, and per voter how often it is right when it votes."""

    toxic: np.ndarray
    accuracy: np.ndarray


def label_model(votes: np.ndarray, rounds: int = 100) -> Labels:
    """Probability that each text is toxic, from the votes of voters of unknown accuracy.

    ``votes`` has a row per text and a column per voter: 1 for toxic, -1 for
    clean, 0 for none.  Expectation-maximisation starts from the majority of
    each text's votes and alternates between how often voters are right, how
    they correlate among toxic and among clean texts, and the probability of
    each text.  Voters that agree on a text share their weight there by their
    correlation, so that ten copies of one voter count as one, while a voter
    that stands alone keeps its full weight.
    """
    sides = np.concatenate([votes > 0, votes < 0], axis=1).astype(np.float32)
    majority = np.sign(votes.sum(axis=1, dtype=float))
    guess = 0.5 + 0.4 * majority
    for _ in range(rounds):
        base = np.clip(guess.mean() if len(guess) else 0.5, 0.01, 0.99)
        prior = np.log(base / (1 - base))
        rate = (guess @ sides + base) / (sides.sum(axis=0) + 1)
        crowd = np.maximum(sides @ _shared_weight(sides, guess), 1)
        new = 1 / (1 + np.exp(-np.clip(prior + sides / crowd @ (np.log(rate / (1 - rate)) - prior), -30, 30)))
        done = np.abs(new - guess).max(initial=0) < 1e-3
        guess = new
        if done:
            break
    right = guess @ (votes > 0) + (1 - guess) @ (votes < 0)
    return Labels(guess, right / np.maximum((votes != 0).sum(axis=0), 1))


def _shared_weight(sides: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Correlation of votes within toxic and within clean texts; what chance explains, and less than none, is 0."""
    total = np.zeros((sides.shape[1],) * 2, np.float32)
    for part in (toxic, 1 - toxic):
        size = max(part.sum(), 1e-9)
        mean = part @ sides / size
        joint = (sides * part[:, None].astype(np.float32)).T @ sides / size - np.outer(mean, mean)
        spread = np.sqrt(np.maximum(np.diag(joint), 0))
        varied = spread > 1e-5
        spread[~varied] = 1
        total += np.where(np.outer(varied, varied), joint / np.outer(spread, spread), 0) * size / max(len(toxic), 1)
    total[total < 3 / np.sqrt(max(len(toxic), 1))] = 0
    np.fill_diagonal(total, 1)
    return total


def _fit_linear(features: np.ndarray, target: np.ndarray, ridge: float = 0.05, rounds: int = 12) -> tuple[np.ndarray, float]:
    """Logistic regression on probabilities, by Newton's method with a small penalty on the weights."""
    telling = features.any(axis=1)  # all other texts are alike and count together
    rows = np.column_stack([features[telling], np.ones(telling.sum())]).astype(float)
    rows = np.vstack([rows, np.append(np.zeros(features.shape[1]), 1.0)])
    times = np.append(np.ones(len(rows) - 1), (~telling).sum())
    target = np.append(target[telling], target[~telling].mean() if times[-1] else 0.0)
    weights = np.zeros(rows.shape[1])
    weights[-1] = -2.0
    penalty = np.full(len(weights), ridge)
    for _ in range(rounds):
        score = 1 / (1 + np.exp(-np.clip(rows @ weights, -30, 30)))
        slope = rows.T @ (times * (target - score)) - penalty * weights
        curve = (rows * (times * np.maximum(score * (1 - score), 1e-3))[:, None]).T @ rows
        weights += np.linalg.solve(curve + np.diag(penalty), slope)
    return weights[:-1], float(weights[-1])


def _letters() -> Alphabet:
    return alphabet(NOT_LETTERS, fold_case=True)


def _word_keys(strings: pa.Array, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys of distinct words and of their beginnings, and the word of each key."""
    data, bounds = text_bytes(strings)
    value = _letters().value
    out, word = [keys], [np.arange(len(keys))]
    for size in STEMS:
        long = np.flatnonzero(np.diff(bounds) > size)
        for low in range(0, len(long), 1 << 14):
            part = long[low : low + (1 << 14)]
            start = bounds[part]
            near = start - start[0]
            stem = range_hashes(data[start[0] : start[-1] + size], value, near, near + size)
            out.append(stem ^ np.uint64(size))
            word.append(part)
    return np.concatenate(out), np.concatenate(word)


def _telling_words(sample: DataFrame, max_words: int) -> np.ndarray:
    """Keys of the words and word beginnings most tied to toxic texts."""
    counts = sample.mapInArrow(_count_texts, "key long, n_toxic long, n_all long")
    n_toxic, n_all = sample.agg(F.coalesce(F.sum("toxic"), F.lit(0)), F.count("*")).first()
    if not 0 < n_toxic < n_all:
        return np.empty(0, np.uint64)
    rate = n_toxic / n_all
    toxic, clean = F.col("n_toxic"), F.col("n_all") - F.col("n_toxic")
    term = lambda n, share: F.when(n > 0, n * F.log(n / (F.col("n_all") * share))).otherwise(0.0)
    rows = (
        counts.groupBy("key")
        .agg(F.sum("n_toxic").alias("n_toxic"), F.sum("n_all").alias("n_all"))
        .where(toxic >= MIN_PRECISION * F.col("n_all"))
        .withColumn("evidence", 2 * (term(toxic, rate) + term(clean, 1 - rate)))
        .where(F.col("evidence") > MIN_EVIDENCE)
        .orderBy(F.desc("evidence"), "key")
        .limit(max_words)
        .collect()
    )
    return np.array([row["key"] for row in rows], np.int64).view(np.uint64)


def _count_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in in_slices(batches):
        toxic = batch.column("toxic").to_numpy()
        found, strings, keys, which = distinct_words(batch.column("text"), _letters())
        if not len(keys):
            continue
        key, word = _word_keys(strings, keys)
        key, place = np.unique(key, return_inverse=True)
        # One entry per text and key, so that a word repeated in a text counts once.
        order = np.argsort(word, kind="stable")
        per_word = np.bincount(word, minlength=len(keys))
        first = np.concatenate(([0], np.cumsum(per_word)))
        times = per_word[which]
        index = np.arange(times.sum()) + np.repeat(first[which] - np.concatenate(([0], np.cumsum(times)[:-1])), times)
        pair = np.unique(np.repeat(found.text, times) * len(key) + place[order[index]])
        text, key_at = pair // len(key), pair % len(key)
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(key.view(np.int64)),
                pa.array(np.bincount(key_at, weights=toxic[text], minlength=len(key)).astype(np.int64)),
                pa.array(np.bincount(key_at, minlength=len(key))),
            ],
            ["key", "n_toxic", "n_all"],
        )


def _held(column: pa.Array, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of text and wanted key that it holds, each once, in order."""
    found, strings, keys, which = distinct_words(column, _letters())
    key, word = _word_keys(strings, keys)
    at = np.minimum(np.searchsorted(wanted, key), len(wanted) - 1)
    hit = wanted[at] == key
    telling = np.zeros(len(keys), bool)
    telling[word[hit]] = True
    order = np.argsort(word[hit], kind="stable")
    at, per_word = at[hit][order], np.bincount(word[hit], minlength=len(keys))
    first = np.concatenate(([0], np.cumsum(per_word)))
    places = np.flatnonzero(telling[which])
    word, text = which[places], found.text[places]
    times = per_word[word]
    index = np.arange(times.sum()) + np.repeat(first[word] - np.concatenate(([0], np.cumsum(times)))[:-1], times)
    pair = np.unique(np.repeat(text, times) * len(wanted) + at[index])
    return pair // len(wanted), pair % len(wanted)


def _held_words(batches: Iterator[pa.RecordBatch], wanted: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in in_slices(batches):
        text, at = _held(batch.column("text"), wanted)
        bounds = np.searchsorted(text, np.arange(batch.num_rows + 1)).astype(np.int32)
        held = pa.ListArray.from_arrays(pa.array(bounds), pa.array(at.astype(np.int32)))
        yield pa.RecordBatch.from_arrays([held, batch.column("toxic")], ["held", "toxic"])
