"""Packing tokenised documents into few sequences of fixed length.

Best-fit packing takes the longest pieces first and puts each where it leaves
the least room.  Only lengths matter for that, so it is planned over a histogram
of lengths, which has as many entries as a sequence has tokens, however many
documents there are.  The plan handles all pieces of one length together: it
says which places their first, second and further ones take.  Pieces are then
numbered within their length, and each takes the place of its number.

A document longer than a sequence is cut into full pieces and a shorter first one.

Ids come from an encoder for rank files; they equal those of other encoders for
the same vocabulary and split pattern.

Defined results: a null or empty text is a document of the end token alone.
Repeated rows and rows without a key are documents of their own.  An empty table
has no pieces.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator, Mapping

import numpy as np
import pandas as pd
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardlake.llm import bpe
from wardlake.llm.text import few_rows, small_batches
from wardlake.session import run_folder

SEQUENCE = 1024
END = 2
# Room for the numbers within one length, in a key made of length and number.
NUMBERS = 1 << 40


def cuts(tokens: int, size: int) -> list[int]:
    """Where the pieces of a document begin and end; only the first may be shorter than a sequence."""
    return [0, *range(tokens % size or min(tokens, size), tokens + 1, size)]


def plan(counts: Mapping[int, int], size: int = SEQUENCE) -> tuple[np.ndarray, int]:
    """Best-fit decreasing over counts of lengths.

    Returns the number of sequences and, in rows, runs of places: length, number
    of the run's first piece within its length, first sequence, pieces for each
    sequence, and offset in it.  Open sequences with equal room are kept as
    ranges, so the work depends on the number of lengths only.
    """
    room: dict[int, list[tuple[int, int]]] = defaultdict(list)  # ranges of sequences: first and how many
    runs, sequences = [], 0
    for length in sorted(counts, reverse=True):
        number = 0
        while left := counts[length] - number:
            free = next((r for r in range(length, size) if room[r]), size)
            if free < size:
                first, n = room[free].pop()
            else:
                first, n = sequences, -(-left // (size // length))
                sequences += n
            each = free // length
            used = min(n, -(-left // each))
            placed = min(left, used * each)
            runs.append((length, number, first, each, size - free))
            number += placed
            last = placed - (used - 1) * each
            for start, many, held in ((first, used - 1, each), (first + used - 1, 1, last), (first + used, n - used, 0)):
                if many:
                    room[free - held * length].append((start, many))
    return np.array(sorted(runs), np.int64).reshape(-1, 5), sequences


def token_pieces(documents: DataFrame, ranks: dict[bytes, int], key: str = "doc_id", text: str = "text", size: int = SEQUENCE, end: int = END, with_ids: bool = False) -> DataFrame:
    """Tokenise whole texts, add the end token and cut what is longer than a sequence.

    ``task`` and ``place`` number the pieces of each length: task by task, and
    within each.  They hold only for one evaluation, so store the result before use.
    """
    columns = ["key", "piece", "start", "length", "ids_crc32", "task", "place", *(["ids"] if with_ids else [])]

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = tiktoken.Encoding("ranks", pat_str=bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
        task, seen = TaskContext.get().partitionId(), np.zeros(size + 1, np.int64)
        for batch in few_rows(batches):
            found = []
            for name, whole in zip(batch["key"], batch["text"], strict=True):
                parts = [np.array(encoder.encode_ordinary(part), "<u4") for part in bpe.pieces(whole)]
                ids = np.concatenate([*parts, np.array([end], "<u4")])
                edges = cuts(len(ids), size)
                for i, (a, b) in enumerate(zip(edges, edges[1:])):
                    found.append((name, i, a, b - a, zlib.crc32(ids[a:b].tobytes()), task, seen[b - a], *([ids[a:b].astype(np.int32)] if with_ids else [])))
                    seen[b - a] += 1
            yield pd.DataFrame(found, columns=columns)

    rows = documents.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    kind = documents.select(key).schema[0].dataType.simpleString()
    return rows.mapInPandas(cut, f"key {kind}, piece int, start long, length long, ids_crc32 long, task int, place long" + (", ids array<int>" if with_ids else ""))


def pack(documents: DataFrame, ranks: dict[bytes, int], key: str = "doc_id", text: str = "text", size: int = SEQUENCE, end: int = END, with_ids: bool = False) -> DataFrame:
    """Every piece of every document with its sequence and its offset there."""
    spark = documents.sparkSession
    folder = run_folder(spark, "pieces")
    with small_batches(spark):
        token_pieces(documents, ranks, key, text, size, end, with_ids).write.parquet(folder)
    pieces = spark.read.parquet(folder)

    tasks = pieces.groupBy("length", "task").agg(F.count("*").alias("n")).checkpoint()
    counts = {r["length"]: r["n"] for r in tasks.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    lengths, numbers, firsts, each, offsets = plan(counts, size)[0].T
    starts = lengths * NUMBERS + numbers

    @F.pandas_udf("sequence_id long, offset long")
    def slot(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        length, number = length.to_numpy(), number.to_numpy()
        run = np.searchsorted(starts, length * NUMBERS + number, side="right") - 1
        along, within = np.divmod(number - numbers[run], each[run])
        return pd.DataFrame({"sequence_id": firsts[run] + along, "offset": offsets[run] + within * length})

    before = F.sum("n").over(Window.partitionBy("length").orderBy("task")) - F.col("n")
    numbered = pieces.join(tasks.select("length", "task", before.alias("before")), ["length", "task"])
    placed = numbered.withColumn("slot", slot("length", F.col("before") + F.col("place")))
    ids = ["ids"] if with_ids else []
    return placed.select(F.col("key").alias(key), "piece", "start", "length", "ids_crc32", "slot.sequence_id", "slot.offset", *ids)


def sequences(packed: DataFrame) -> DataFrame:
    """The token ids of every sequence, from pieces packed with their ids."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return packed.groupBy("sequence_id").agg(F.flatten(F.transform(parts, lambda p: p["ids"])).alias("ids"))
