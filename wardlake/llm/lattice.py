"""Language-model scores from a subword lattice that a corpus has taught.

A word can be cut into vocabulary pieces in many ways.  Its probability is the
sum over all of them of the product of the pieces' probabilities, which the
forward recursion finds in one pass.  Pieces never span two words, so a text's
probability is the product over its words and its end.

Two things are learned from the corpus.  Pieces are as likely as they are in its
distinct words, each cut into the longest pieces that fit.  And each of its words
is an edge of its own that crosses the lattice at once: with V distinct words, one
seen c times among N has probability (c + V * pieces) / (N + V), where ``pieces`` is
what the ways through pieces add up to.  Frequent words follow the corpus, and
unseen ones their pieces.  A second score smooths word counts alone.

The corpus is read in blocks of documents.  Each distinct word of a block is
one row, so a word that every document holds is counted and looked up once a
block, however common it is.

Defined results: null and empty texts hold only their end.  Without learning
texts the vocabulary's own probabilities count, and the base score is 0.
Repeated rows count, and score, each on its own.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping
from math import exp, log, log10

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlake.llm.text import as_bytes, slices
from wardlake.session import run_folder

# Text of a block on average, in bytes; documents are dealt to blocks by hash.
BLOCK_BYTES = 8 << 20
WORD_START = "▁"
# The token that ends every text; no word holds a space.
END = b" "
LN10 = log(10)
# The vocabulary's own probabilities weigh as much as this many learned pieces for each one it lists.
PRIOR = 0.1


class Pieces(dict):
    """Natural logarithm of each vocabulary piece's probability."""

    def __init__(self, scored: list[tuple[str, float]]):
        """``scored`` holds pieces with their scores, which are log-probabilities or, if whole numbers, negative ranks.

        Ranks become probabilities by Zipf's law.
        """
        ranked = all(score == int(score) for _, score in scored)
        weights = [(piece, 1 / (3 - score) if ranked else exp(score)) for piece, score in scored]
        total = sum(w for _, w in weights) * 1.02  # leaves a share for the end of the text
        super().__init__({piece: log(w / total) for piece, w in weights if w > 0})
        self.longest = max(map(len, self), default=1)
        self.end = log(0.02 / 1.02)
        least = min(self.values(), default=-20.0)
        self.byte = [self.get(f"<0x{b:02X}>", least) for b in range(256)]

    def longest_match(self, word: str) -> list[str]:
        """The word cut into pieces from its start, each as long as possible; other characters are spelled in bytes."""
        text = WORD_START + word
        found, at = [], 0
        while at < len(text):
            end = next((e for e in range(min(len(text), at + self.longest), at, -1) if text[at:e] in self), None)
            if end is None:
                end = at + 1
                found += [f"<0x{b:02X}>" for b in text[at].encode("utf-8", "replace")]
            else:
                found.append(text[at:end])
            at = end
        return found

    def learned(self, counts: Mapping[str, int]) -> Pieces:
        """The same pieces, as likely as ``counts`` says."""
        prior = PRIOR * len(self)
        return Pieces([(piece, log(counts.get(piece, 0) + prior * exp(p))) for piece, p in self.items()]) if counts else self

    def marginal(self, word: str) -> float:
        """Natural logarithm of the summed probability of all ways to cut the word into pieces."""
        text = WORD_START + word
        reached = [0.0]
        get, longest = self.get, self.longest
        for end in range(1, len(text) + 1):
            ways = [reached[start] + p for start in range(max(0, end - longest), end) if (p := get(text[start:end])) is not None]
            if text[end - 1] not in self:  # spelled in bytes
                ways.append(reached[end - 1] + sum(self.byte[b] for b in text[end - 1].encode("utf-8", "replace")))
            top = max(ways)
            reached.append(top + log(sum(exp(w - top) for w in ways)) if len(ways) > 1 else top)
        return reached[-1]


def read_pieces(path: str) -> Pieces:
    """The pieces of a stored subword vocabulary."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    return Pieces([(model.id_to_piece(i), model.get_score(i)) for i in range(model.get_piece_size()) if not model.is_control(i) and not model.is_unknown(i)])


def words(data: bytes) -> list[bytes]:
    """White-space separated words of a whole text, A-Z in lower case."""
    return [w for piece in slices(data) for w in piece.lower().split()] if len(data) > BLOCK_BYTES else data.lower().split()


def _block_words(block: pd.DataFrame) -> pd.DataFrame:
    """Each distinct word of a block, with how often the learning documents hold it."""
    learned: Counter[bytes] = Counter()
    other: set[bytes] = {END}
    for data, learn in zip(block["data"], block["learn"], strict=True):
        own = words(data)
        if learn:
            learned.update(own)
            learned[END] += 1
        else:
            other.update(own)
    found = [*learned, *other.difference(learned)]
    return pd.DataFrame({"word": found, "n": [learned[w] for w in found], "block": block["block"].iloc[0]})


def learn_pieces(vocabulary: DataFrame, pieces: Pieces) -> Pieces:
    """The pieces with the probabilities that they have in the distinct ``word`` values of ``vocabulary``."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: Counter[str] = Counter()
        for batch in batches:
            for word in batch["word"]:
                found.update(pieces.longest_match(word.decode("utf-8", "replace")))
        if found:
            yield pd.DataFrame({"piece": list(found), "n": list(found.values())})

    counted = vocabulary.select("word").mapInPandas(count, "piece string, n long").groupBy("piece").agg(F.sum("n").alias("n"))
    return pieces.learned({r["piece"]: r["n"] for r in counted.collect() if r["piece"] in pieces})


def score(documents: DataFrame, learn: Column, pieces: Pieces, key: str = "doc_id", text: str = "text", block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """The probability of every document under the lattice learned from those where ``learn`` is true.

    Returns the key, ``learn``, n_tokens, n_known, train_tokens, base_score
    (smoothed word counts alone), score (all ways through the lattice), and
    pieces_score (only those through pieces), all scores as logarithms to base 10.
    """
    spark = documents.sparkSession
    rows = documents.select(F.col(key).alias("key"), F.coalesce(learn, F.lit(False)).alias("learn"), as_bytes(text).alias("data"))
    size = documents.agg(F.sum(F.octet_length(text))).first()[0] or 0
    rows = rows.withColumn("block", F.pmod(F.xxhash64("key", "data"), F.lit(size // block_bytes + 1)).cast("int"))

    counted = rows.groupBy("block").applyInPandas(_block_words, "word binary, n long, block int")
    stored = run_folder(spark, "words")
    counted.groupBy("word").agg(F.sum("n").alias("n"), F.collect_list("block").alias("blocks")).write.parquet(stored)
    vocabulary = spark.read.parquet(stored)
    totals = vocabulary.agg(F.sum("n"), F.count_if(F.col("n") > 0)).first()
    tokens, distinct = totals[0] or 0, totals[1] or 0
    taught = learn_pieces(vocabulary.where((F.col("n") > 0) & (F.col("word") != F.lit(END))), pieces)

    @F.pandas_udf("double")
    def marginal(column: pd.Series) -> pd.Series:
        return column.map(lambda w: taught.end if w == END else taught.marginal(w.decode("utf-8", "replace")))

    def score_block(block: pd.DataFrame, known: pd.DataFrame) -> pd.DataFrame:
        n, lattice = known["n"].to_numpy(float), known["marginal"].to_numpy(float)
        base = np.log10((n + 0.5) / (tokens + 0.5 * (distinct + 1)))
        prior = max(distinct, 1)
        with np.errstate(divide="ignore"):
            mixed = np.logaddexp(np.log(n), log(prior) + lattice) / LN10 - log10(tokens + prior)
        place = dict(zip(known["word"], range(len(known)), strict=True)).__getitem__
        out = []
        for data in block["data"]:
            at = np.fromiter(map(place, [*words(data), END]), np.int64)
            out.append((len(at), int((n[at] > 0).sum()), tokens, base[at].sum(), mixed[at].sum(), lattice[at].sum() / LN10))
        scores = pd.DataFrame(out, columns=["n_tokens", "n_known", "train_tokens", "base_score", "score", "pieces_score"])
        return pd.concat([block[["key", "learn"]].reset_index(drop=True), scores], axis=1)

    kind = documents.select(key).schema[0].dataType.simpleString()
    shape = f"key {kind}, learn boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double, pieces_score double"
    lookups = vocabulary.withColumn("marginal", marginal("word")).select(F.explode("blocks").alias("block"), "word", "n", "marginal")
    return rows.groupBy("block").cogroup(lookups.groupBy("block")).applyInPandas(score_block, shape).withColumnRenamed("key", key)
