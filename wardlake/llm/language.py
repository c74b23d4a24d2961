"""Language identification in two steps: the language family first, then the language within it.

Close relatives such as Spanish and Portuguese share most letter sequences, so
one flat classifier spends its weights on telling apart what is far apart.
Here one linear support vector machine per pair of families votes for the
family, and one per pair of languages inside that family votes for the
language.  Features are the hashed sequences of one to three letters.

Defined results: a text that is null, empty or without a letter is ``und``
with score 0.  With one learned language every other text gets it; with none,
every text is ``und``.  Repeated rows are predicted alike.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardlake.llm.text import as_bytes, small_batches
from wardlake.session import run_folder

UNKNOWN = "und"
SIZE = 4096
# Labelled documents that the machines are fitted on, at most; rare languages come first.
TRAINING_ROWS = 4_000
PARTS = 64
# Family of each language by its ISO 639-1 code; a language not listed is a family of its own.
FAMILIES = {
    "germanic": "en de nl sv da no nb nn is af lb fy yi",
    "romance": "fr es it pt ro ca gl oc",
    "slavic": "ru uk be pl cs sk bg sr hr bs sl mk",
    "uralic": "fi et hu",
    "turkic": "tr az kk ky uz tk tt",
    "indo-aryan": "hi bn ur pa mr gu ne si",
    "semitic": "ar he am mt",
}
FAMILY_OF = {code: family for family, codes in FAMILIES.items() for code in codes.split()}
LETTER = regex.compile(r"\p{L}")
# ASCII letters in lower case and every non-ASCII byte; the rest separates words.
LETTERS = np.frombuffer(bytes(b if b > 127 or chr(b).isalpha() else 32 for b in bytes(range(256)).lower()), np.uint8)
# Bytes of a text whose letter sequences are hashed at once.
PIECE = 1 << 20


def letter_counts(data: bytes) -> np.ndarray:
    """Normalised square roots of the counts of hashed one- to three-byte sequences in the whole text."""
    counts = np.zeros(SIZE)
    for at in range(0, len(data), PIECE):
        a = LETTERS[np.frombuffer(data[at : at + PIECE + 2], np.uint8)].astype(np.uint32)
        for n in (1, 2, 3):
            mixed = a[: len(a) - n + 1] + np.uint32(n << 24)
            for k in range(1, n):
                mixed = mixed + (a[k : len(a) - n + 1 + k] << np.uint32(8 * k))
            counts += np.bincount((mixed * np.uint32(2654435761)) >> np.uint32(20), minlength=SIZE)
    counts = np.sqrt(counts)
    return (counts / max(np.linalg.norm(counts), 1e-12)).astype(np.float32)


def separate(x: np.ndarray, side: np.ndarray, penalty: float = 1e-4, steps: int = 150) -> np.ndarray:
    """Weights of a linear support vector machine with squared hinge loss; ``side`` holds -1 and 1, the last column of ``x`` ones."""
    share = np.where(side > 0, 0.5 / max((side > 0).sum(), 1), 0.5 / max((side < 0).sum(), 1)).astype(np.float32)
    w = ahead = np.zeros(x.shape[1], np.float32)
    rate = 1 / (2 * 2 + penalty)
    for step in range(steps):  # accelerated gradient descent; rows have norm 1 or sqrt(2) with the bias
        short = np.maximum(0, 1 - side * (x @ ahead))
        new = ahead - rate * (penalty * ahead - 2 * (x.T @ (share * side * short)))
        ahead = new + step / (step + 3) * (new - w)
        w = new
    return w


@dataclass
class Vote:
    """One machine for each pair of classes; the class with the most wins, then the largest summed margin, is chosen."""

    classes: list[str]
    machines: np.ndarray = field(default_factory=lambda: np.zeros((0, SIZE + 1), np.float32))

    def choose(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The chosen class of each row as an index, and how sure the closest of its duels was (0.5 to 1 for a winner)."""
        margins = x @ self.machines[:, :-1].T + self.machines[:, -1]
        totals = np.zeros((len(x), len(self.classes)))
        least = np.full((len(x), len(self.classes)), np.inf)
        for k, (i, j) in enumerate(combinations(range(len(self.classes)), 2)):
            m = margins[:, k]
            for c, own in ((i, m), (j, -m)):
                totals[:, c] += (own > 0) * 1e3 + np.clip(own, -9, 9)
                least[:, c] = np.minimum(least[:, c], own)
        best = totals.argmax(axis=1)
        return best, 1 / (1 + np.exp(-4 * np.minimum(least[np.arange(len(x)), best], 9)))


@dataclass
class LanguageModel:
    families: Vote
    within: dict[str, Vote]

    def predict(self, texts: list[bytes]) -> pd.DataFrame:
        """Language and score of each text."""
        out = pd.DataFrame({"lang": [UNKNOWN] * len(texts), "score": 0.0})
        rows = np.array([i for i, t in enumerate(texts) if self.families.classes and LETTER.search(t.decode("utf-8", "replace"))], int)
        if not len(rows):
            return out
        x = np.stack([letter_counts(texts[i]) for i in rows])
        family, sure = self.families.choose(x)
        for f in set(family.tolist()):
            own = family == f
            vote = self.within[self.families.classes[f]]
            language, inner = vote.choose(x[own])
            out.loc[rows[own], "lang"] = np.array(vote.classes, object)[language]
            out.loc[rows[own], "score"] = sure[own] * inner
        return out


def contests(languages: list[str]) -> dict[str, dict[str, list[str]]]:
    """Between which classes each vote decides, and the languages of each class: "" holds the families, each family its own languages."""
    families: dict[str, dict[str, list[str]]] = {}
    for language in sorted(languages):
        families.setdefault(FAMILY_OF.get(language, language), {})[language] = [language]
    return {"": {f: list(families[f]) for f in sorted(families)}} | {f"family {f}": families[f] for f in sorted(families)}


def fit_machine(rows: pd.DataFrame) -> pd.DataFrame:
    """The machine of one pair of classes from the texts of both."""
    rows = rows.sort_values(["key", "language"], kind="stable")
    x = np.ones((len(rows), SIZE + 1), np.float32)
    x[:, :-1] = np.frombuffer(b"".join(rows.pop("counts")), np.float16).reshape(-1, SIZE)
    return pd.DataFrame({"machine": rows["machine"].iloc[:1], "weights": [separate(x, rows["side"].to_numpy(np.float32)).tobytes()]})


def train(documents: DataFrame, lang: str = "lang", key: str = "doc_id", text: str = "text", max_rows: int = TRAINING_ROWS) -> LanguageModel:
    """Fit on the documents with a language, or on ``max_rows`` of them with rare languages first."""
    known = documents.where(F.col(key).isNotNull() & F.col(lang).isNotNull()).select(key, F.col(lang).alias("language"))
    # A common language is ranked in parts, each of which offers its share.
    part = Window.partitionBy("language", F.pmod(F.xxhash64(key), F.lit(PARTS))).orderBy(F.xxhash64(key, F.lit(1)), key)
    ranked = known.withColumn("place", F.row_number().over(part)).where(F.col("place") <= -(-max_rows // PARTS))
    chosen = ranked.orderBy("place", F.xxhash64(key), key).limit(max_rows).drop("place").distinct()

    @F.pandas_udf("binary")
    def counts_of(texts: pd.Series) -> pd.Series:
        return texts.map(lambda data: letter_counts(data).astype(np.float16).tobytes())

    spark, folder = documents.sparkSession, run_folder(documents.sparkSession, "letter-counts")
    rows = documents.select(key, as_bytes(text).alias("data")).join(F.broadcast(chosen), key)
    rows.select(F.col(key).alias("key"), "language", counts_of("data").alias("counts")).write.parquet(folder)
    rows = spark.read.parquet(folder)

    votes = contests([r[0] for r in rows.select("language").distinct().collect()])
    pairs = [(vote, a, b) for vote, classes in votes.items() for a, b in combinations(classes, 2)]
    sides = [(c, k, side) for k, (vote, a, b) in enumerate(pairs) for own, side in ((a, 1), (b, -1)) for c in votes[vote][own]]
    # Each machine is fitted by a task of its own; only the weights come to the driver.
    texts = rows.join(F.broadcast(spark.createDataFrame(sides, "language string, machine int, side int")), "language")
    with small_batches(spark):
        fitted = texts.groupBy("machine").applyInPandas(fit_machine, "machine int, weights binary").collect() if pairs else []
    weights = {r["machine"]: np.frombuffer(r["weights"], np.float32) for r in fitted}

    def vote_of(vote: str) -> Vote:
        own = [weights[k] for k, pair in enumerate(pairs) if pair[0] == vote]
        return Vote(list(votes[vote]), np.array(own, np.float32).reshape(-1, SIZE + 1))

    return LanguageModel(vote_of(""), {f: vote_of(f"family {f}") for f in votes[""]})


def has_letter(text: Column | str) -> Column:
    """Whether each text holds a letter of any script."""
    @F.pandas_udf("boolean")
    def found(texts: pd.Series) -> pd.Series:
        return texts.map(lambda data: LETTER.search(data.decode("utf-8", "replace")) is not None)

    return found(as_bytes(text))


def language(text: Column | str, model: LanguageModel) -> Column:
    """A column with the predicted language of each whole text and a score from 0 to 1."""
    @F.pandas_udf("lang string, score double")
    def predict(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in texts:
            yield pd.concat([model.predict(batch[i : i + 256].tolist()) for i in range(0, max(len(batch), 1), 256)], ignore_index=True)

    return predict(as_bytes(text))
