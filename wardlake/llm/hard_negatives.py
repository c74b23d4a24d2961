"""Hard negatives: rows of another label that score nearly as high as an anchor's own positives.

Scores are inner products of whole-numbered vectors.  An anchor's positives are
its best rows of the same label.  For each positive, its negatives are the best
rows of other labels whose score lies in a window around a share of the
positive's.

Both searches are exact and prune by coordinates.  Rows are sorted by length
into buckets.  For a bucket, the scores still wanted bound the angle between the
anchor and a row, and that angle bounds the row's value in each coordinate.  The
anchor's largest coordinates are its focus: each bucket keeps a sorted list of
values per coordinate, from which the feasible range selects candidates, and the
candidates of all focus coordinates are intersected.  Only what is left is
scored exactly.  The longest rows come first, so the scores found there narrow
the ranges for the others; a bucket whose rows are too short is skipped whole.

Rows are dealt to blocks, each indexed in one task, and anchors pass through it in batches.

Defined results: rows with a null key, label or vector, or a null or non-finite
component, take no part.  Only vectors of equal length are compared.  Rows with
an anchor's key are the anchor itself.  Equal scores are ordered by key.
Positives with a score below zero have no negatives.  Scores must fit 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardlake.llm.topk import whole_numbers

# Rows indexed in one task at most, and at least while others of the cluster's cores are idle.
BLOCK_ROWS, LEAST_ROWS = 1 << 16, 1 << 12
# Searches that pass through one task.
PART_SEARCHES = 1 << 20
# Rows of one length bucket, and the least length in it relative to the greatest.
BUCKET_ROWS, BUCKET_SHARE = 1 << 12, 0.9
FOCUS = 4
# Searches answered together.
TOGETHER = 256
# Room for rounding in angles and ranges.
SLACK = 1e-6
# Bounds that exclude no score.
LEAST, MOST = -(1 << 62), 1 << 62


class Bucket:
    """Rows of similar length with a sorted list of each coordinate's values."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, values: np.ndarray, lengths: np.ndarray):
        self.ids, self.labels, self.values = ids, labels, values
        self.longest, self.shortest = lengths.max(), lengths.min()
        self.unit = (values / np.maximum(lengths, 1)[:, None]).T.copy()
        self.order = np.argsort(self.unit, axis=1)
        self.sorted = np.take_along_axis(self.unit, self.order, axis=1)

    def angles(self, length: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The least and greatest angle of rows that score from low to high, and whether there can be any."""
        near, far = np.maximum(length * self.longest, 1), np.maximum(length * self.shortest, 1)
        least = low / np.where(low > 0, near, far)
        most = high / np.where(high > 0, far, near)
        possible = (least <= 1 + SLACK) & (most >= -1 - SLACK) & (low <= high)
        return np.arccos(np.clip(most, -1, 1)), np.arccos(np.clip(least, -1, 1)), possible

    def candidates(self, anchor: np.ndarray, closest: float, widest: float) -> np.ndarray | None:
        """Rows whose focus coordinates all lie in their feasible ranges; None if that excludes no row."""
        focus = np.argsort(-np.abs(anchor))[:FOCUS]
        own = np.arccos(np.clip(anchor[focus], -1, 1))
        inner = np.maximum(np.maximum(own - widest, closest - own), 0)
        outer = np.minimum(np.minimum(own + widest, 2 * np.pi - own - closest), np.pi)
        low, high = np.cos(outer) - SLACK, np.cos(inner) + SLACK
        spans = [np.searchsorted(self.sorted[f], (a, b)) for f, a, b in zip(focus, low, high, strict=True)]
        best = min(range(len(spans)), key=lambda i: spans[i][1] - spans[i][0])
        if spans[best][1] - spans[best][0] == len(self.ids):
            return None
        rows = self.order[focus[best]][slice(*spans[best])]
        for f, a, b in zip(focus, low, high, strict=True):
            rows = rows[(self.unit[f][rows] >= a) & (self.unit[f][rows] <= b)]
        return rows


class LengthBuckets:
    """An index of rows for exact searches of the best scores within bounds."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, values: np.ndarray):
        lengths = np.sqrt((values.astype(np.float64) ** 2).sum(axis=1))
        # Products of numbers below this bound are exact as floats, which are multiplied much faster.
        self.kind = np.float64 if lengths.max(initial=0) < 2**26 else np.int64
        order = np.argsort(-lengths, kind="stable")
        self.buckets, self.scored = [], 0
        start = 0
        while start < len(order):
            end = int(np.searchsorted(-lengths[order], -BUCKET_SHARE * lengths[order[start]], side="right"))
            rows = order[start : min(max(end, start + 1), start + BUCKET_ROWS)]
            self.buckets.append(Bucket(ids[rows], labels[rows], values[rows].astype(self.kind), lengths[rows]))
            start += len(rows)

    def search(self, own: np.ndarray, labels: np.ndarray, anchors: np.ndarray, low: np.ndarray, high: np.ndarray, k: int, same: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The k best rows of the same or other labels for each anchor: (search, id, score).

        ``self.scored`` counts the scores that were computed.
        """
        lengths = np.sqrt((anchors.astype(np.float64) ** 2).sum(axis=1))
        units = anchors / np.maximum(lengths, 1)[:, None]
        exact = anchors.astype(self.kind)
        low = low.copy()
        best = tuple(np.zeros(0, np.int64) for _ in range(3))
        for bucket in self.buckets:
            closest, widest, possible = bucket.angles(lengths, low, high)
            found, whole = [best], []
            for i in np.flatnonzero(possible):
                rows = bucket.candidates(units[i], closest[i], widest[i])
                if rows is None:
                    whole.append(i)
                elif len(rows):
                    found.append(self._fitting(bucket, rows, np.array([i]), own, labels, exact, low, high, k, same))
            if whole:
                found.append(self._fitting(bucket, slice(None), np.array(whole), own, labels, exact, low, high, k, same))
            search, ids, scores = (np.concatenate(x) for x in zip(*found, strict=True))
            order = np.lexsort((ids, -scores, search))
            search, ids, scores = search[order], ids[order], scores[order]
            place = np.arange(len(search)) - np.searchsorted(search, search)
            best = tuple(x[place < k] for x in (search, ids, scores))
            last = place == k - 1
            low[search[last]] = np.maximum(low[search[last]], scores[last])
        return best

    def _fitting(self, bucket: Bucket, rows, which: np.ndarray, own, labels, anchors, low, high, k: int, same: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Score some rows for some anchors; what can be among the k best."""
        ids, scores = bucket.ids[rows], anchors[which] @ bucket.values[rows].T
        self.scored += scores.size
        fits = (bucket.labels[rows] == labels[which, None]) == same
        fits &= (ids != own[which, None]) & (scores >= low[which, None]) & (scores <= high[which, None])
        if scores.shape[1] > k:
            ranked = np.where(fits, scores, np.iinfo(np.int64).min if self.kind is np.int64 else -np.inf)
            fits &= scores >= np.partition(ranked, -k, axis=1)[:, -k, None]
        search, row = np.nonzero(fits)
        return which[search], ids[row], scores[search, row].astype(np.int64)


def _matrix(values: pd.Series) -> np.ndarray:
    return np.stack(values.to_numpy()).astype(np.int64)


def best_in_bounds(rows: DataFrame, searches: DataFrame, k: int, same: bool, block_rows: int = BLOCK_ROWS, part_searches: int = PART_SEARCHES) -> DataFrame:
    """For each search (anchor, name, label, values, low, high) its k best rows (id, label, values): anchor, name, id, score and rank.

    ``name`` tells searches of one anchor apart.
    """
    n, cores = rows.count(), rows.sparkSession.sparkContext.defaultParallelism
    blocks = max(1, -(-n // block_rows), min(cores, n // LEAST_ROWS))
    parts = max(1, -(-searches.count() // part_searches))

    def each(column: str, count: int):
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1))).alias(column)

    def dealt(count: int, *columns: str):
        return F.pmod(F.xxhash64(*columns), F.lit(count)).cast("int")

    unused = [F.lit(0).cast("long").alias(c) for c in ("name", "low", "high")]
    stored = rows.select(dealt(blocks, "id").alias("block"), each("part", parts), F.lit(False).alias("asks"), "id", "label", "values", *unused)
    asked = searches.select(each("block", blocks), dealt(parts, "anchor", "name").alias("part"), F.lit(True).alias("asks"), F.col("anchor").alias("id"), "name", "label", "values", "low", "high")
    cells = stored.unionByName(asked).select((F.col("block") * parts + F.col("part")).cast("int").alias("cell"), "asks", "id", "name", "label", "values", "low", "high")

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, held, indexes = None, [], None
        for batch in batches:
            for cell, group in batch.groupby("cell", sort=False):
                if cell != current:
                    current, held, indexes = cell, [], None
                held.append(group[~group["asks"]])
                asks = group[group["asks"]]
                if not len(asks):
                    continue
                if indexes is None:  # the rows of a cell come before its searches
                    table, held = pd.concat(held), []
                    indexes = {width: LengthBuckets(g["id"].to_numpy(), g["label"].to_numpy(), _matrix(g["values"])) for width, g in table.groupby(table["values"].map(len))}
                for width, g in asks.groupby(asks["values"].map(len)):
                    for start in range(0, len(g) if width in indexes else 0, TOGETHER):
                        some = g[start : start + TOGETHER]
                        own, labels, low, high = (some[c].to_numpy() for c in ("id", "label", "low", "high"))
                        at, ids, scores = indexes[width].search(own, labels, _matrix(some["values"]), low, high, k, same)
                        yield pd.DataFrame({"anchor": own[at], "name": some["name"].to_numpy()[at], "id": ids, "score": scores})

    found = cells.repartitionById(blocks * parts, "cell").sortWithinPartitions("cell", "asks").mapInPandas(search, "anchor long, name long, id long, score long")
    place = F.row_number().over(Window.partitionBy("anchor", "name").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", place).where(F.col("rank") <= k)


def hard_negatives(
    rows: DataFrame, anchors: DataFrame, key: str = "vec_id", vector: str = "embedding", label: str = "label", positives: int = 5, negatives: int = 10, least: int = 30, most: int = 90
) -> DataFrame:
    """For each anchor and positive, the best negatives that score from ``least`` to ``most`` percent of the positive.

    Returns anchor_id, positive_id, rank, negative_id, positive_score and negative_score.
    """

    def prepared(table: DataFrame) -> DataFrame:
        whole = table.select(F.col(key).cast("long").alias("id"), F.col(label).cast("long").alias("label"), whole_numbers(vector).alias("values"))
        return whole.na.drop()

    base = prepared(rows)
    asked = prepared(anchors).groupBy(F.col("id").alias("anchor")).agg(F.min(F.struct("label", "values")).alias("row")).select("anchor", "row.*")
    own = best_in_bounds(base, asked.select("*", *[F.lit(x).cast("long").alias(c) for c, x in (("name", 0), ("low", LEAST), ("high", MOST))]), positives, True)
    own = own.select("anchor", F.col("id").alias("name"), F.col("score").alias("positive_score")).checkpoint()
    low, high = F.expr(f"({least} * positive_score + 99) div 100"), F.expr(f"{most} * positive_score div 100")
    windows = own.where("positive_score >= 0").join(asked, "anchor").select("anchor", "name", "label", "values", low.alias("low"), high.alias("high"))
    found = best_in_bounds(base, windows, negatives, False).join(own, ["anchor", "name"])
    return found.select(
        F.col("anchor").alias("anchor_id"), F.col("name").alias("positive_id"), "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
