"""Exact top-k inner products over a bit-sliced index.

Vectors are turned into whole numbers.  For each attribute, the index holds one
bitmap per binary digit, with a bit for every row.  A query's scores come from
bitmap arithmetic alone: every set digit of a query component adds the slices
of that attribute, shifted, and full adders reduce the slices of one weight to
a sum and a carry for the next.  The result is again bit-sliced, so the best
rows are found from the most significant slice downward: while more rows than
asked for have the digit set, the others drop out.  The rows that tie at the
border are resolved by their ids.

Rows are dealt into blocks of bounded size, indexed once, and the index is
stored.  Queries are searched in blocks too: each is sent to the tasks,
which go through the stored index and keep a query's best rows so far.

Defined results: vectors that are null, empty, or hold a null or non-finite
component take no part, nor do those whose length differs from the query's.  A
row is never its own result; rows with equal ids are one another's own.  With
fewer rows than asked for, all are returned.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardlake.llm.text import small_batches
from wardlake.session import run_folder

SCALE = 256
# Rows whose bitmaps are built together, and queries that are sent to the tasks together, at most.
BLOCK_ROWS = 1 << 16
BLOCK_QUERIES = 1 << 16
# Components that a block of either kind holds, about: long vectors make blocks of fewer rows.
BLOCK_VALUES = 1 << 22
STORED = "width int, ids binary, low binary, digits binary, slices binary"


class BitSlicedIndex:
    """Bitmaps of the binary digits of every attribute, least significant first.

    Values are stored less the attribute's smallest one, so that none is negative.
    """

    def __init__(self, ids: np.ndarray, values: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids, values = ids[order], values[order]
        self.low = values.min(axis=0)
        self.rows = len(ids)
        self.slices = []
        for column in (values - self.low).T:
            digits = int(column.max()).bit_length()
            self.slices.append([self._pack((column >> d) & 1) for d in range(digits)])

    def stored(self) -> tuple[int, bytes, bytes, bytes, bytes]:
        """The index as a row of ``STORED``."""
        digits = np.array([len(own) for own in self.slices], np.int64)
        bitmaps = b"".join(bitmap.tobytes() for own in self.slices for bitmap in own)
        return len(self.low), self.ids.tobytes(), self.low.tobytes(), digits.tobytes(), bitmaps

    @classmethod
    def restored(cls, ids: bytes, low: bytes, digits: bytes, slices: bytes) -> BitSlicedIndex:
        index = cls.__new__(cls)
        index.ids, index.low = np.frombuffer(ids, np.int64), np.frombuffer(low, np.int64)
        index.rows = len(index.ids)
        bitmaps = iter(np.frombuffer(slices, np.uint64).reshape(-1, -(-index.rows // 64)))
        index.slices = [[next(bitmaps) for _ in range(n)] for n in np.frombuffer(digits, np.int64)]
        return index

    def _pack(self, bits: np.ndarray) -> np.ndarray:
        packed = np.packbits(bits.astype(np.uint8), bitorder="little")
        return np.pad(packed, (0, -len(packed) % 8)).view(np.uint64)

    def _unpack(self, bitmap: np.ndarray) -> np.ndarray:
        return np.flatnonzero(np.unpackbits(bitmap.view(np.uint8), count=self.rows, bitorder="little"))

    def scores(self, query: np.ndarray) -> tuple[list[np.ndarray | None], int]:
        """The slices of every row's score, and the number to add to each.

        A negative component q adds |q| times what the attribute lacks to its
        largest value, which is the complement of its slices.
        """
        waiting: dict[int, list[np.ndarray]] = defaultdict(list)
        base = int(query @ self.low)
        for q, slices in zip(query.tolist(), self.slices, strict=True):
            if q < 0:
                base += q * ((1 << len(slices)) - 1)
                slices = [~s for s in slices]
            for shift in range(abs(q).bit_length()):
                if abs(q) >> shift & 1:
                    for digit, bitmap in enumerate(slices):
                        waiting[shift + digit].append(bitmap)
        found: list[np.ndarray | None] = []
        weight = 0
        while weight <= max(waiting, default=-1):
            own = waiting[weight]
            while len(own) > 2:  # full adder: three bitmaps become a sum and a carry
                third = len(own) // 3
                a, b, c = (np.stack(own[k * third : (k + 1) * third]) for k in range(3))
                either = a ^ b
                waiting[weight + 1].extend(a & b | either & c)
                own = [*own[3 * third :], *(either ^ c)]
            if len(own) == 2:
                waiting[weight + 1].append(own[0] & own[1])
                own = [own[0] ^ own[1]]
            found.append(own[0] if own else None)
            weight += 1
        return found, base

    def top(self, query: np.ndarray, k: int, own: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the k best rows other than ``own``, best first, ties to the smaller id."""
        slices, base = self.scores(query)
        open_rows = self._pack(self.ids != own)
        sure = np.zeros_like(open_rows)
        left = k
        for bitmap in reversed(slices):
            if bitmap is None:
                continue
            ahead = open_rows & bitmap
            n = int(np.bitwise_count(ahead).sum())
            if n > left:
                open_rows = ahead
            else:
                sure |= ahead
                left -= n
                open_rows = open_rows & ~bitmap
            if not left:
                break
        places = np.concatenate([self._unpack(sure), self._unpack(open_rows)[:left]])
        totals = np.full(len(places), base, np.int64)
        for weight, bitmap in enumerate(slices):
            if bitmap is not None:
                totals += ((bitmap[places >> 6] >> (places & 63).astype(np.uint64)) & np.uint64(1)).astype(np.int64) << weight
        order = np.lexsort((self.ids[places], -totals))
        return self.ids[places[order]], totals[order]


def whole_numbers(vector: str, scale: int = SCALE) -> Column:
    """floor(scale * x) of every component; null if the vector can't take part."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(finite & (F.size(vector) > 0), F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("long")))


def _by_width(table: pd.DataFrame) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Ids and components of the vectors of each length."""
    for width, own in table.groupby(table["values"].map(len)):
        yield width, own["id"].to_numpy(np.int64), np.stack(own["values"].to_numpy()).astype(np.int64)


def _indexed(batches: Iterator[pd.DataFrame], block_rows: int) -> Iterator[pd.DataFrame]:
    """Index the rows of one task, in blocks of one vector length each."""
    waiting: dict[int, list[tuple[np.ndarray, np.ndarray]]] = defaultdict(list)

    def finished(width: int) -> Iterator[pd.DataFrame]:
        ids, values = map(np.concatenate, zip(*waiting.pop(width), strict=True))
        n = -(-len(ids) // block_rows)
        for own, part in zip(np.array_split(ids, n), np.array_split(values, n), strict=True):
            yield pd.DataFrame([BitSlicedIndex(own, part).stored()], columns=["width", "ids", "low", "digits", "slices"])

    for batch in batches:
        for width, ids, values in _by_width(batch):
            waiting[width].append((ids, values))
            if sum(len(i) for i, _ in waiting[width]) >= block_rows:
                yield from finished(width)
        if sum(v.size for own in waiting.values() for _, v in own) >= BLOCK_VALUES:
            for width in list(waiting):
                yield from finished(width)
    for width in list(waiting):
        yield from finished(width)


def _best(blocks: Iterator[pd.DataFrame], sought: dict[int, tuple[np.ndarray, np.ndarray]], k: int) -> Iterator[pd.DataFrame]:
    """The k best rows of one task's index blocks for every query."""
    best: dict[tuple[int, int], tuple[np.ndarray, np.ndarray]] = {}
    for batch in blocks:
        for width, *block in batch.itertuples(index=False):
            if width not in sought:
                continue
            index = BitSlicedIndex.restored(*block)
            for at, (own, query) in enumerate(zip(*sought[width], strict=True)):
                ids, scores = index.top(query, k, own)
                if (width, at) in best:
                    ids, scores = (np.concatenate(both) for both in zip(best[width, at], (ids, scores), strict=True))
                    first = np.lexsort((ids, -scores))[:k]
                    ids, scores = ids[first], scores[first]
                best[width, at] = ids, scores
    for (width, at), (ids, scores) in best.items():
        yield pd.DataFrame({"query_id": sought[width][0][at], "vec_id": ids, "score": scores})


def top_k(
    rows: DataFrame, queries: DataFrame, key: str = "vec_id", vector: str = "embedding", k: int = 5, block_rows: int = BLOCK_ROWS, block_queries: int = BLOCK_QUERIES
) -> DataFrame:
    """The k best rows for every query: query_id, rank, vec_id and score."""
    spark = rows.sparkSession

    def prepared(table: DataFrame) -> DataFrame:
        found = table.select(F.col(key).cast("long").alias("id"), whole_numbers(vector).alias("values"))
        return found.where(F.col("id").isNotNull() & F.col("values").isNotNull())

    def blocks_of(table: DataFrame, most: int) -> int:
        n, size = table.agg(F.count("*"), F.coalesce(F.sum(F.size("values")), F.lit(0))).first()
        return max(1, -(-n // most), -(-size // BLOCK_VALUES))

    folder = run_folder(spark, "vectors")
    base = prepared(rows)
    # Full blocks: a query takes about as long on a small block as on a large one.
    dealt = base.repartition(blocks_of(base, block_rows))
    dealt.mapInPandas(lambda batches: _indexed(batches, block_rows), STORED).write.option("maxRecordsPerFile", 4).parquet(f"{folder}/index")
    index = spark.read.schema(STORED).parquet(f"{folder}/index")

    prepared(queries).distinct().write.parquet(f"{folder}/queries")
    asked = spark.read.schema("id long, values array<long>").parquet(f"{folder}/queries")
    n_blocks = blocks_of(asked, block_queries)
    found = "query_id long, vec_id long, score long"
    for block in range(n_blocks):
        own = asked.where(F.pmod(F.xxhash64("id", "values"), F.lit(n_blocks)) == block).toPandas()
        sought = {width: (ids, values) for width, ids, values in _by_width(own)}
        with small_batches(spark):
            index.mapInPandas(lambda blocks, sought=sought: _best(blocks, sought, k), found).write.mode("append").parquet(f"{folder}/found")
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    best = spark.read.schema(found).parquet(f"{folder}/found")
    return best.withColumn("rank", place).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
