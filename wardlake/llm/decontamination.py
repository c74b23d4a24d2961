"""Benchmark decontamination by Wu-Manber multi-pattern search over words.

Every run of ``WINDOW`` consecutive words of a benchmark item is a pattern.
For each block of two words, a shift table says how far the search may jump
without missing a pattern, so most words of a clean document are never looked
at.  Where the shift is zero, the block is the end of some pattern; the bucket
of that block, split by the patterns' first words, holds the patterns to
compare directly.

Words are runs of ASCII letters and digits and of any non-ASCII characters,
with A-Z in lower case.  Items of fewer words are one pattern as a whole.

The patterns are cut and freed of repeats by Spark.  Benchmarks of any size are
then searched in blocks of patterns of bounded size, one after the other, over
all documents; only one block at a time is fetched.

Defined results: null and empty texts hold no words and no hits.  Items without
words are never found.  An item that comes twice counts once; one with a null
id marks words but is not listed.  Without items nothing is hit.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlake.llm.text import ALNUM, as_bytes, slices
from wardlake.session import run_folder

WINDOW = 10
# Patterns that one pass over the documents searches for, about.  Each takes about a kilobyte in a task.
BLOCK_PATTERNS = 50_000


def words(data: bytes) -> list[bytes]:
    return data.translate(ALNUM).split()


class Patterns:
    """Search tables for patterns of one length, in words."""

    def __init__(self, patterns: dict[tuple[bytes, ...], list[str]], length: int):
        self.length, self.items = length, patterns
        self.block = min(2, length)
        self.jump = length - self.block + 1
        self.shift: dict[tuple[bytes, ...], int] = {}
        self.buckets: dict[tuple[bytes, ...], dict[bytes, list[tuple[bytes, ...]]]] = defaultdict(lambda: defaultdict(list))
        for p in patterns:
            for end in range(self.block, length + 1):
                block = p[end - self.block : end]
                self.shift[block] = min(self.shift.get(block, self.jump), length - end)
            self.buckets[p[-self.block :]][p[0]].append(p)
        self.buckets = {k: dict(v) for k, v in self.buckets.items()}

    def search(self, text: list[bytes]) -> Iterator[tuple[int, tuple[bytes, ...]]]:
        """The start and the pattern of each occurrence."""
        at, n, block, length, shift, jump = self.length, len(text), self.block, self.length, self.shift, self.jump
        while at <= n:
            step = shift.get(tuple(text[at - block : at]), jump)
            if step:
                at += step
                continue
            start = at - length
            for p in self.buckets[tuple(text[at - block : at])].get(text[start], ()):
                if tuple(text[start:at]) == p:
                    yield start, p
            at += 1


def build(items: list[tuple[str | None, tuple[bytes, ...]]]) -> list[Patterns]:
    """Search tables, one for each pattern length, from (item id, pattern) pairs."""
    by_length: dict[int, dict[tuple[bytes, ...], list[str]]] = defaultdict(lambda: defaultdict(list))
    for item, p in items:
        own = by_length[len(p)][p]
        if item is not None and item not in own:
            own.append(item)
    return [Patterns(dict(p), n) for n, p in sorted(by_length.items())]


def scan(data: bytes, tables: list[Patterns]) -> tuple[int, list[tuple[int, int]], list[str]]:
    """Number of words, merged spans of hit words, and found items of one whole text."""
    found: set[tuple[bytes, ...]] = set()
    items: set[str] = set()
    spans: list[tuple[int, int]] = []
    keep = max((t.length for t in tables), default=1) - 1
    carried: list[bytes] = []
    total = 0
    for piece in slices(data):
        own = words(piece)
        text = carried + own
        first = total - len(carried)
        for t in tables:
            for start, p in t.search(text):
                spans.append((first + start, first + start + t.length))
                if p not in found:
                    found.add(p)
                    items.update(t.items[p])
        total += len(own)
        carried = text[len(text) - keep :] if keep else []
    merged: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return total, merged, sorted(items)


def patterns(benchmark: DataFrame, item: str, text: str, window: int) -> DataFrame:
    """The distinct patterns of each item: its id and the words, joined by spaces."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for name, data in zip(batch["item"], batch["data"], strict=True):
                own = words(data)
                starts = range(max(len(own) - window, 0) + 1 if own else 0)
                for first in range(0, len(starts), 10_000):
                    yield pd.DataFrame({"item": name, "pattern": [b" ".join(own[i : i + window]) for i in starts[first : first + 10_000]]})

    return benchmark.select(F.col(item).cast("string").alias("item"), as_bytes(text).alias("data")).mapInPandas(cut, "item string, pattern binary").distinct()


def pattern_blocks(benchmark: DataFrame, item: str, text: str, window: int, size: int) -> Iterator[list[tuple[str | None, tuple[bytes, ...]]]]:
    """The benchmark's patterns, about ``size`` at a time."""
    spark = benchmark.sparkSession
    folder = run_folder(spark, "patterns")
    patterns(benchmark, item, text, window).write.parquet(folder)
    stored = spark.read.schema("item string, pattern binary").parquet(folder)
    n = -(-stored.count() // size)
    for block in range(n):
        own = stored.where(F.pmod(F.xxhash64("item", "pattern"), F.lit(n)) == block)
        yield [(r["item"], tuple(bytes(r["pattern"]).split(b" "))) for r in own.collect()]


def _hits(text: Column, patterns: list[tuple[str | None, tuple[bytes, ...]]]) -> Column:
    @F.pandas_udf("n_words long, spans array<struct<start:long,end:long>>, items array<string>")
    def find(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        tables = build(patterns)
        for batch in texts:
            rows = [scan(data, tables) for data in batch]
            yield pd.DataFrame({"n_words": [r[0] for r in rows], "spans": [[{"start": a, "end": b} for a, b in r[1]] for r in rows], "items": [r[2] for r in rows]})

    return find(as_bytes(text))


def mark(
    documents: DataFrame, benchmark: DataFrame, text: str = "text", item: str = "item_id", item_text: str = "text", into: str = "hits", window: int = WINDOW, block_patterns: int = BLOCK_PATTERNS
) -> DataFrame:
    """Add a struct column: the number of words, the spans of hit words (end exclusive) and the items found.

    One block of patterns takes one pass.  With more, each pass is written to
    the shared folder before the next, so a task holds one block at a time.
    """
    spark = documents.sparkSession
    marked = None
    for block in pattern_blocks(benchmark, item, item_text, window, block_patterns):
        if marked is None:
            marked = documents.withColumn(into, _hits(F.col(text), block))
            continue
        folder = run_folder(spark, "decontamination")
        marked.write.parquet(folder)
        before = spark.read.parquet(folder)
        more = f"{into}_more"
        marked = before.withColumn(more, _hits(F.col(text), block)).withColumn(into, _merge(F.col(into), F.col(more))).drop(more)
    return marked if marked is not None else documents.withColumn(into, _hits(F.col(text), []))


def _merge(a: Column, b: Column) -> Column:
    """The hits of two passes over the same text as one; touching spans become one."""
    spans = F.array_sort(F.concat(a["spans"], b["spans"]))
    joined = F.aggregate(
        spans,
        F.slice(spans, 1, 1),
        lambda done, x: F.when(
            x["start"] <= F.element_at(done, -1)["end"],
            F.concat(F.slice(done, 1, F.size(done) - 1), F.array(F.struct(F.element_at(done, -1)["start"].alias("start"), F.greatest(F.element_at(done, -1)["end"], x["end"]).alias("end")))),
        ).otherwise(F.concat(done, F.array(x))),
    )
    return F.struct(a["n_words"].alias("n_words"), joined.alias("spans"), F.array_sort(F.array_union(a["items"], b["items"])).alias("items"))


def hit_words(hits: Column) -> Column:
    """How many words the hit spans cover."""
    return F.aggregate(hits["spans"], F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
