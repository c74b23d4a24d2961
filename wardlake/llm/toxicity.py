"""Toxicity scores from a factorization machine over hashed terms.

A linear model adds up single words; the factorization machine also learns a
weight for every pair of terms as the inner product of two short vectors, so
an insult beside a group mention can weigh more than the two apart.

The model is fitted on a bounded sample of labelled documents and then scores
whole texts in every task.  The weights of single terms are fitted first, those
of terms that say little about the label under a stronger penalty.  The vectors
then learn what single terms leave unexplained.  Every term that enough
documents hold has a vector, also one that says nothing alone.

Defined results: a null text scores as an empty one, which gets the model's
base rate.  With no labelled row, or labels of one class only, every text gets
that class's smoothed rate.  Repeated rows score alike.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlake.llm.text import ALNUM, as_bytes, bounded_sample, slices

BUCKETS = 1 << 18
FACTORS = 4
# Labelled documents that the model is fitted on, at most.
TRAINING_ROWS = 10_000
# A term counts only if this many fitted documents hold it.
MIN_DOCUMENTS = 5
# Chi-squared value at which a term's own weight is held back by half; below it by more, but never wholly.
HALF_CHI = 50.0
# Lengths, in bytes, of the word beginnings that count as terms of their own.
STEMS = (4, 6)


class TermBuckets(dict):
    """Buckets of a word and of its beginnings, which inflected forms share; remembered while there is room.

    With ``kept``, a mask over the buckets, the others are left out.
    """

    def __init__(self, kept: np.ndarray | None = None):
        super().__init__()
        self.kept = bytes([1]) * BUCKETS if kept is None else kept[:BUCKETS].astype(np.uint8).tobytes()

    def __missing__(self, word: bytes) -> tuple[int, ...]:
        if len(self) > 300_000:
            self.clear()
        found = [zlib.crc32(word) % BUCKETS]
        for n in STEMS:
            if len(word) > n:
                found.append(zlib.crc32(b"^" + word[:n]) % BUCKETS)
        kept = self[word] = tuple([b for b in found if self.kept[b]])
        return kept


def terms(data: bytes, buckets: TermBuckets) -> np.ndarray:
    """The distinct buckets of one text."""
    words: set[bytes] = set()
    for piece in slices(data):
        words.update(piece.translate(ALNUM).split())
    return np.array(sorted(set(chain.from_iterable(map(buckets.__getitem__, words)))), np.int32)


@dataclass
class FactorizationMachine:
    """score = sigmoid(bias + sum of term weights + sum over term pairs of their vectors' products)."""

    bias: float
    weights: np.ndarray
    vectors: np.ndarray

    def margins(self, rows: list[np.ndarray]) -> np.ndarray:
        """The log-odds of each row of term buckets."""
        flat, starts = _flatten(rows)
        return self.bias + _margin_parts(flat, starts, self.weights, self.vectors)[0]

    def scores(self, rows: list[np.ndarray]) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.margins(rows), -30, 30)))


def _flatten(rows: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """All buckets in one array; a last, always zero bucket keeps empty rows in place."""
    padded = [np.append(r, BUCKETS) for r in rows]
    return np.concatenate(padded), np.cumsum([0, *map(len, padded[:-1])])


def _margin_parts(flat, starts, weights, vectors):
    rows = vectors[flat]
    sums = np.add.reduceat(rows, starts, axis=0)
    squares = np.add.reduceat((rows * rows).sum(axis=1), starts)
    return np.add.reduceat(weights[flat], starts) + 0.5 * ((sums * sums).sum(axis=1) - squares), sums, rows


def _trust(rows: list[np.ndarray], labels: np.ndarray, n: int) -> np.ndarray:
    """How freely each term's own weight may grow, 0 to 1, by the chi-squared statistic of its presence."""
    held = np.bincount(np.concatenate(rows), minlength=n)
    own = np.bincount(np.concatenate(rows), np.repeat(labels, list(map(len, rows))), n)
    expected = held * labels.mean()
    chi = (own - expected) ** 2 * len(rows) / np.maximum(expected * (1 - labels.mean()) * (len(rows) - held), 1e-9)
    return chi / (chi + HALF_CHI)


class _Steps:
    """AdaGrad: parameters that move less the more they have moved."""

    def __init__(self, start: np.ndarray, rate: float):
        self.now, self.rate, self.seen = start, rate, np.full_like(start, 1e-2)

    def take(self, slope: np.ndarray) -> None:
        self.seen += slope**2
        self.now -= self.rate * slope / np.sqrt(self.seen)


def fit(
    rows: list[np.ndarray], labels: np.ndarray, linear_passes: int = 40, passes: int = 12, batch: int = 256, rate: float = 0.2, penalty: float = 1e-5, pair_penalty: float = 1e-3, seed: int = 7
) -> FactorizationMachine:
    """Fit on the logistic loss, ``linear_passes`` without pairs and then ``passes`` with them; ``labels`` holds 0 and 1."""
    rng = np.random.default_rng(seed)
    base = (labels.sum() + 0.5) / (len(labels) + 1)
    model = FactorizationMachine(float(np.log(base / (1 - base))), np.zeros(BUCKETS + 1), np.zeros((BUCKETS + 1, FACTORS)))
    if len(set(labels.tolist())) < 2:
        return model
    held = np.flatnonzero(np.bincount(np.concatenate(rows), minlength=BUCKETS) >= MIN_DOCUMENTS)
    none = len(held)  # a last term without weight keeps empty rows in place
    place = np.full(BUCKETS, -1)
    place[held] = np.arange(none)
    rows = [np.append((own := place[r])[own >= 0], none) for r in rows]
    trust = _trust(rows, labels, none + 1)
    trust[none] = 0
    start = rng.normal(0, 0.01, (none + 1, FACTORS))
    start[none] = 0
    bias, weights, vectors = _Steps(np.array([model.bias]), rate), _Steps(np.zeros(none + 1), rate), _Steps(start, rate)
    for turn in range(linear_passes + passes):
        order = rng.permutation(len(rows))
        for at in range(0, len(order), batch):
            chosen = order[at : at + batch]
            lengths = np.array([len(rows[i]) for i in chosen])
            flat, starts = np.concatenate([rows[i] for i in chosen]), np.cumsum([0, *lengths[:-1]])
            if turn < linear_passes:
                margin = np.add.reduceat((weights.now * trust)[flat], starts)
            else:
                margin, sums, own = _margin_parts(flat, starts, weights.now * trust, vectors.now)
            error = 1 / (1 + np.exp(-np.clip(bias.now + margin, -30, 30))) - labels[chosen]
            each = np.repeat(error, lengths)
            if turn >= linear_passes:
                pulls = each[:, None] * (np.repeat(sums, lengths, axis=0) - own)
                vectors.take(np.stack([np.bincount(flat, pulls[:, k], none + 1) for k in range(FACTORS)], axis=1))
                # Short vectors shrink to nothing, so that pairs without evidence add no noise.
                size = np.maximum(np.sqrt((vectors.now**2).sum(axis=1, keepdims=True)), 1e-12)
                shrink = rate * pair_penalty * len(chosen) * (1 / np.sqrt(vectors.seen)).mean(axis=1, keepdims=True)
                vectors.now *= np.maximum(0, 1 - shrink / size)
                vectors.now[none] = 0
            weights.take(np.bincount(flat, each, none + 1) * trust + penalty * len(chosen) * weights.now)
            bias.take(np.array([error.sum()]))
    model.bias = float(bias.now[0])
    model.weights[held], model.vectors[held] = (weights.now * trust)[:none], vectors.now[:none]
    return model


def train(documents: DataFrame, labels: DataFrame, label: str = "toxic", key: str = "doc_id", text: str = "text", max_rows: int = TRAINING_ROWS) -> FactorizationMachine:
    """Fit on the labelled documents, or on a fixed sample of ``max_rows`` of them."""
    chosen = bounded_sample(labels.where(F.col(key).isNotNull() & F.col(label).isNotNull()).select(key, F.col(label).cast("double").alias("label")), key, max_rows)

    @F.pandas_udf("array<int>")
    def buckets_of(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        buckets = TermBuckets()
        for batch in texts:
            yield batch.map(lambda data: terms(data, buckets))

    sample = documents.select(key, as_bytes(text).alias("data")).join(F.broadcast(chosen), key).select(key, "label", buckets_of("data").alias("terms")).toPandas()
    sample = sample.sort_values([key, "label"], kind="stable")
    return fit([np.asarray(x, np.int32) for x in sample["terms"]], sample["label"].to_numpy(float))


def toxicity(text: Column | str, model: FactorizationMachine) -> Column:
    """A column with the probability, 0 to 1, that each whole text is toxic."""
    @F.pandas_udf("double")
    def score(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        buckets = TermBuckets((model.weights != 0) | model.vectors.any(axis=1))
        for batch in texts:
            yield pd.Series([model.scores([terms(data, buckets)])[0] for data in batch], dtype=float)

    return score(as_bytes(text))
