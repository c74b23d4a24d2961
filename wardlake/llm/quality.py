"""Document quality from a Bradley-Terry model of pairwise preferences.

Each pair of a good and a poor document is a preference.  The model gives
every document a strength, linear in its features, so that the chance of one
being preferred is the logistic function of the difference in strength.  A
document passes if its strength lies above the quantile of strengths that
matches the share of good documents among the labelled ones.

The model is fitted on every labelled document.  They are dealt to blocks, which
hold documents of both classes, and each document is in a pair of its block at
least once.

Features describe form, not topic: the mix of characters, word length, and how
much of the text repeats itself.

Defined results: a null text scores as an empty one.  With no labelled row, or
labels of one class only, all texts get the same score: 1 if every label is
good, 0 if every label is poor, and the pass mark without labels.  Repeated
rows score alike.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlake.llm.text import as_bytes, slices
from wardlake.session import run_folder

# Labelled documents in a block on average, and how many of the rarer class it holds if there are as many.
BLOCK_ROWS = 4_000
BLOCK_RARE = 100
# The strength at the pass mark is exact to this part of all labelled documents.
BAR_ACCURACY = 100_000
# Scores from here on pass.
PASS_MARK = 0.7
FEATURES = 128 + 5


def form(data: bytes) -> np.ndarray:
    """Features of one whole text."""
    out = np.zeros(FEATURES)
    counts = np.zeros(256)
    words, distinct, longest = 0, set(), 0
    for piece in slices(data):
        counts += np.bincount(np.frombuffer(piece, np.uint8), minlength=256)
        found = piece.split()
        words += len(found)
        distinct.update(found)
        longest = max(longest, len(max(found, key=len, default=b"")))
    size = max(len(data), 1)
    out[:128] = np.sqrt(counts[:128] / size)
    upper, lower = counts[65:91].sum(), counts[97:123].sum()
    out[128:] = (np.sqrt(counts[128:].sum() / size), upper / max(upper + lower, 1), len(distinct) / max(words, 1), np.log1p(words) / 10, np.log1p(longest) / 10)
    return out


@dataclass
class PreferenceModel:
    """Strength = features @ weights; ``bar`` is the strength at the pass mark."""

    weights: np.ndarray
    bar: float

    def scores(self, x: np.ndarray) -> np.ndarray:
        gap = x @ self.weights - self.bar + np.log(PASS_MARK / (1 - PASS_MARK))
        return 1 / (1 + np.exp(-np.clip(gap, -30, 30)))


def _preferences(block: pd.DataFrame) -> pd.DataFrame:
    """Differences between good and poor documents of a block, every second one turned round; each document is in one."""
    block = block.sort_values(["order", "key"], kind="stable")
    good, poor = (np.array(block["form"][block["label"] == label].tolist()).reshape(-1, FEATURES) for label in (1, 0))
    n = max(len(good), len(poor)) if len(good) and len(poor) else 0
    at = np.arange(n)
    sign = 1 - 2 * (at % 2)
    gaps = (good[at % len(good)] - poor[at % len(poor)]) * sign[:, None] if n else np.empty((0, FEATURES))
    return pd.DataFrame({"gap": list(gaps), "preferred": (sign > 0).astype(float)})


def fit(forms: DataFrame, penalty: float = 2e-5) -> PreferenceModel:
    """Fit the strengths of all rows of ``forms`` (key, label, form) on differences between good and poor ones."""
    counts = {r["label"]: r["count"] for r in forms.groupBy("label").count().collect()}
    good, poor = counts.get(1.0, 0), counts.get(0.0, 0)
    if not good or not poor:
        return PreferenceModel(np.zeros(FEATURES), 0.0 if not good + poor else -60.0 if good else 60.0)
    rare, rows = min(good, poor), good + poor
    blocks = rows // BLOCK_ROWS + 1
    # Documents of the rarer class are in as many blocks as it takes to have enough in each.
    copies = -(-min(rare, BLOCK_RARE) * blocks // rare)
    copy = F.explode(F.sequence(F.lit(0), F.when(F.col("label") == float(good <= poor), copies - 1).otherwise(0)))
    dealt = forms.withColumn("order", F.xxhash64("key", "form")).select("*", copy.alias("copy"))
    dealt = dealt.withColumn("block", F.pmod(F.col("order") + F.col("copy"), F.lit(blocks)))
    pairs = dealt.groupBy("block").applyInPandas(_preferences, "gap array<double>, preferred double")
    learner = LogisticRegression(featuresCol="gap", labelCol="preferred", fitIntercept=False, regParam=penalty, maxIter=100)
    weights = learner.fit(pairs.select(array_to_vector("gap").alias("gap"), "preferred")).coefficients.toArray()

    @F.pandas_udf("double")
    def strength(column: pd.Series) -> pd.Series:
        return pd.Series(np.array(column.tolist()).reshape(-1, FEATURES) @ weights)

    # Half-way between the last document that shall fail and the first that shall pass.
    edges = forms.agg(F.percentile_approx(strength("form"), [poor / rows, (poor + 1) / rows], BAR_ACCURACY)).first()[0]
    return PreferenceModel(weights, sum(edges) / 2)


def labelled_forms(documents: DataFrame, labels: DataFrame, label: str, key: str, text: str) -> DataFrame:
    """(key, label, form) of every labelled document.

    Texts stay where they are read: only their features, of fixed size, are shuffled to the labels.
    """

    @F.pandas_udf("array<double>")
    def form_of(texts: pd.Series) -> pd.Series:
        return texts.map(form)

    chosen = labels.where(F.col(key).isNotNull() & F.col(label).isNotNull()).select(key, F.col(label).cast("double").alias("label"))
    return documents.select(key, form_of(as_bytes(text)).alias("form")).join(chosen, key).select(F.col(key).alias("key"), "label", "form")


def train(documents: DataFrame, labels: DataFrame, label: str = "quality", key: str = "doc_id", text: str = "text") -> PreferenceModel:
    """Fit on all labelled documents."""
    # Stored, since fitting reads them several times.
    stored = run_folder(documents.sparkSession, "forms")
    labelled_forms(documents, labels, label, key, text).write.parquet(stored)
    return fit(documents.sparkSession.read.parquet(stored))


def quality(text: Column | str, model: PreferenceModel) -> Column:
    """A column with the quality, 0 to 1, of each whole text."""
    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.scores(np.array([form(t) for t in texts]).reshape(-1, FEATURES)))

    return score(as_bytes(text))
