"""Near-duplicate groups by an exact Jaccard join on word shingles, with signature trees.

Two texts are linked if their sets of five-word shingles overlap by at least
three quarters.  The join loses no link and never lists all pairs:

1. Texts with equal sets are one node from the start.
2. Linked sets of sizes m and n share a shingle among the first few of each,
   in any order that all sets use.  Only these first shingles are compared.
   The order puts shingles last that a sketch of all documents counts often, so
   a passage that many documents quote rarely brings them together.
3. In each group of sets around one shingle, all are compared with one of them,
   and those that this leaves apart with a few others.  That joins most copies of
   a text, however many there are.
4. What is left in a group, sets of different components, is searched by a
   signature tree.  Each node of the tree holds the OR of its sets' token
   bitmaps and their range of sizes, which bound the overlap of any two sets
   below a pair of nodes.  Traversal of the tree against itself drops pairs of
   nodes that can't hold a link, or whose sets are all joined already.
5. Pairs from both steps whose own bitmaps allow a link are compared exactly.
   Only their texts are fetched again.

Shingles and sets are known by 64-bit hashes.

Defined results: a text of fewer than five words is one shingle as a whole.
Null texts and those without words have no shingle and are linked with nothing.
Rows with equal keys are one document of the graph.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardlake.llm.components import connected
from wardlake.llm.text import as_bytes, few_rows, slices, small_batches
from wardlake.session import run_folder

WORDS = 5
# Least overlap of linked sets: intersection / union >= SHARE / WHOLE.
SHARE, WHOLE = 75, 100
# Counters of the sketch that orders shingles from rare to common.
SKETCH = 1 << 18
# Bits of a set's bitmap.
BITS = 4096
# Bits of the filter that picks the texts to fetch.  It lets a few others through, more in larger tables.
FILTER_BITS = 1 << 25
# Sets that one task searches by a tree; larger groups are searched in pairs of parts.
PART = 2_000
STAR_TURNS = 3
# Sets of a group that the others are compared with in each turn after the first.
HUBS = 4
MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93, 0xFF51AFD7ED558CCD], np.uint64)


class WordHashes(dict):
    """The hash of each word, remembered while there is room."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > 150_000:
            self.clear()
        found = self[word] = xxhash.xxh64_intdigest(word)
        return found


def _stir(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * MIX[0]
    return x ^ (x >> np.uint64(29))


def shingles(data: bytes, hashes: WordHashes) -> np.ndarray:
    """The sorted hashes of the distinct shingles of one whole text."""
    found = [np.fromiter(map(hashes.__getitem__, piece.lower().split()), np.uint64) for piece in slices(data)]
    words = found[0] if len(found) == 1 else np.concatenate(found)
    if not len(words):
        return words
    n = min(len(words), WORDS)
    total = np.full(len(words) - n + 1, n, np.uint64)
    for k in range(n):
        total = _stir(total + words[k : len(words) - n + 1 + k] * MIX[k])
    return np.unique(total)


def set_name(tokens: np.ndarray) -> int:
    """One number for a whole set."""
    return int(xxhash.xxh64_intdigest(tokens.tobytes()) >> 1) if len(tokens) else -1


def least_overlap(m, n):
    """The smallest intersection of linked sets of m and n shingles."""
    return -(-SHARE * (m + n) // (SHARE + WHOLE))


def linked(a: np.ndarray, b: np.ndarray) -> bool:
    """Whether two sorted sets overlap enough."""
    both = len(np.intersect1d(a, b, assume_unique=True))
    return WHOLE * both >= SHARE * (len(a) + len(b) - both)


def bitmap(tokens: np.ndarray) -> np.ndarray:
    bits = np.zeros(BITS, np.uint8)
    bits[(tokens >> np.uint64(20)) % np.uint64(BITS)] = 1
    return np.packbits(bits).view(np.uint64)


def may_link(a: np.ndarray, b: np.ndarray, m: np.ndarray, n: np.ndarray) -> np.ndarray:
    """Whether sets of m and n shingles with these bitmaps can overlap enough."""
    spare = np.minimum(m - np.bitwise_count(a).sum(axis=1), n - np.bitwise_count(b).sum(axis=1))
    return np.minimum(np.bitwise_count(a & b).sum(axis=1) + spare, np.minimum(m, n)) >= least_overlap(m, n)


def tree_pairs(bits: np.ndarray, size: np.ndarray, part: np.ndarray, component: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of rows that may be linked and aren't joined yet, from a tree traversed against itself.

    With two values in ``part``, only pairs between the two are returned.
    """
    order = np.lexsort((size, component, part))
    n = 1 << max(len(order) - 1, 0).bit_length()
    spare = n - len(order)

    def grow(x: np.ndarray, fill: int) -> np.ndarray:
        return np.concatenate([x[order], np.full((spare, *x.shape[1:]), fill, x.dtype)])

    size = size.astype(np.int64)
    level = {
        "bits": grow(bits, 0),
        "low": grow(size, 1 << 40),
        "high": grow(size, 0),
        # Shingles of a set that its bitmap doesn't tell apart.
        "extra": grow(size - np.bitwise_count(bits).sum(axis=1), 0),
        "first": grow(component, np.iinfo(np.int64).max),
        "last": grow(component, np.iinfo(np.int64).min),
        "part_first": grow(part, 9),
        "part_last": grow(part, -9),
    }
    levels = [level]
    joins = {"bits": np.bitwise_or, "low": np.minimum, "high": np.maximum, "extra": np.maximum, "first": np.minimum, "last": np.maximum, "part_first": np.minimum, "part_last": np.maximum}
    while len(level["low"]) > 1:
        level = {k: joins[k](v[::2], v[1::2]) for k, v in level.items()}
        levels.append(level)
    across = len(np.unique(part)) > 1
    found: list[np.ndarray] = []
    waiting = [(len(levels) - 1, np.zeros((1, 2), np.int64))]
    while waiting:
        depth, pairs = waiting.pop()
        v, (x, y) = levels[depth], pairs.T
        low, high = v["low"], v["high"]
        keep = (WHOLE * high[x] >= SHARE * low[y]) & (WHOLE * high[y] >= SHARE * low[x])
        keep &= (np.minimum(v["first"][x], v["first"][y]) != np.maximum(v["last"][x], v["last"][y])) & (high[x] > 0) & (high[y] > 0)
        if across:
            keep &= np.minimum(v["part_first"][x], v["part_first"][y]) != np.maximum(v["part_last"][x], v["part_last"][y])
        x, y = x[keep], y[keep]
        shared = np.bitwise_count(v["bits"][x] & v["bits"][y]).sum(axis=1)
        most = np.minimum(shared + np.minimum(v["extra"][x], v["extra"][y]), np.minimum(high[x], high[y]))
        keep = most >= least_overlap(low[x], low[y])
        x, y = x[keep], y[keep]
        if not depth:
            found.append(np.stack([x, y], axis=1)[x != y])
            continue
        below = np.concatenate([np.stack([2 * x + i, 2 * y + j], axis=1) for i in (0, 1) for j in (0, 1)])
        below = below[below[:, 0] <= below[:, 1]]
        waiting += [(depth - 1, below[at : at + 20_000]) for at in range(0, len(below), 20_000)]
    pairs = np.concatenate(found) if found else np.zeros((0, 2), np.int64)
    return order[pairs[:, 0]], order[pairs[:, 1]]


def _profiles(rows: DataFrame, kind: str) -> DataFrame:
    """Per document its number of shingles and the name of its set; and per task a sketch of its sets' shingles."""

    def profile(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes, seen, sketch = WordHashes(), set(), np.zeros(SKETCH, np.int64)
        for batch in few_rows(batches):
            found = []
            for data in batch["data"]:
                tokens = shingles(data, hashes)
                name, bits = set_name(tokens), None
                if name not in seen:
                    seen.add(name)
                    np.add.at(sketch, tokens % np.uint64(SKETCH), 1)
                    bits = bitmap(tokens).tobytes()
                found.append((len(tokens), name, bits))
            yield pd.DataFrame({"key": batch["key"], "size": [f[0] for f in found], "node": [f[1] for f in found], "bits": [f[2] for f in found], "sketch": None})
        yield pd.DataFrame({"key": [None], "size": 0, "node": -1, "bits": None, "sketch": [sketch.tobytes()]})

    return rows.mapInPandas(profile, f"key {kind}, size long, node long, bits binary, sketch binary")


def _postings(rows: DataFrame, sketch: np.ndarray) -> DataFrame:
    """The first shingles of every set, rare ones first: enough that linked sets share one."""
    common = sketch.astype(np.int32)

    def first(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes, seen = WordHashes(), set()
        for batch in few_rows(batches):
            parts = []
            for data in batch["data"]:
                tokens = shingles(data, hashes)
                name, n = set_name(tokens), len(tokens)
                if n and name not in seen:
                    seen.add(name)
                    order = np.argsort(common[tokens % np.uint64(SKETCH)], kind="stable")
                    parts.append((tokens[order[: n - -(-SHARE * n // WHOLE) + 1]], name, n))
            if parts:
                lengths = [len(p[0]) for p in parts]
                yield pd.DataFrame({"token": np.concatenate([p[0] for p in parts]).view(np.int64), "node": np.repeat([p[1] for p in parts], lengths), "size": np.repeat([p[2] for p in parts], lengths)})

    return rows.mapInPandas(first, "token long, node long, size long")


def _may_hold(wanted: DataFrame, key: str) -> tuple[DataFrame, Column]:
    """A filter of fixed size over the wanted keys: its table of one row, and whether a row's key may be among them.

    Spark itself looks the bits up, so that a task that reads texts needs one Python process only.
    """
    place = F.pmod(F.xxhash64(key), F.lit(FILTER_BITS))

    def mark(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        marks = np.zeros(FILTER_BITS, bool)
        for batch in batches:
            marks[batch["place"].to_numpy()] = True
        yield pd.DataFrame({"marks": [np.packbits(marks, bitorder="little").tobytes()]})

    parts = wanted.select(place.alias("place")).coalesce(8).mapInPandas(mark, "marks binary").rdd.map(lambda r: np.frombuffer(r[0], np.uint8))
    marks = parts.treeAggregate(np.zeros(FILTER_BITS // 8, np.uint8), lambda x, y: x | y, lambda x, y: x | y)

    table = wanted.sparkSession.createDataFrame([(marks.view(np.int64).tolist(),)], "marks array<long>", verifySchema=False)
    return F.broadcast(table), F.getbit(F.get(table["marks"], (place / 64).cast("int")), (place % 64).cast("int")) == 1


def _only(rows: DataFrame, wanted: DataFrame) -> DataFrame:
    """The rows whose key may be among the wanted ones."""
    return rows.join(*_may_hold(wanted, "key"), "left_semi")


def without_keys(rows: DataFrame, dropped: DataFrame, key: str) -> DataFrame:
    """The rows whose key isn't among the dropped ones; of the others' texts, hardly any are shuffled."""
    may_hold = _may_hold(dropped, key)
    return rows.join(*may_hold, "left_anti").unionByName(rows.join(*may_hold, "left_semi").join(dropped, key, "left_anti").select(rows.columns))


def _sets(rows: DataFrame) -> DataFrame:
    """The shingles of the sets in ``rows`` (data, node)."""

    def build(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes = WordHashes()
        for batch in few_rows(batches):
            found = [(node, t) for node, data in zip(batch["node"], batch["data"], strict=True) if set_name(t := shingles(data, hashes)) == node]
            yield pd.DataFrame({"node": [n for n, _ in found], "tokens": [t.tobytes() for _, t in found]})

    return rows.select("node", "data").mapInPandas(build, "node long, tokens binary")


def _possible(pairs: DataFrame, heads: DataFrame) -> DataFrame:
    """The pairs (a, b) that their bitmaps allow."""

    @F.pandas_udf("boolean")
    def possible(a: pd.Series, b: pd.Series, m: pd.Series, n: pd.Series) -> pd.Series:
        one, two = (np.frombuffer(b"".join(x), np.uint64).reshape(len(x), -1) for x in (a, b))
        return pd.Series(may_link(one, two, m.to_numpy(), n.to_numpy()))

    one, two = (heads.select(F.col("node").alias(x), F.col("bits").alias(f"{x}_bits"), F.col("size").alias(f"{x}_size")) for x in "ab")
    return pairs.join(one, "a").join(two, "b").where(possible("a_bits", "b_bits", "a_size", "b_size")).select("a", "b")


def _links(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) whose sets overlap enough, by exact comparison."""

    @F.pandas_udf("boolean")
    def enough(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series([linked(np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)) for x, y in zip(a, b, strict=True)], dtype=bool)

    one, two = (sets.select(F.col("node").alias(x), F.col("tokens").alias(f"{x}_tokens")) for x in "ab")
    return pairs.join(one, "a").join(two, "b").where(enough("a_tokens", "b_tokens")).select("a", "b")


def _search(cells: pd.DataFrame) -> pd.DataFrame:
    """Possible links within each cell of some groups."""
    found = [np.zeros((0, 2), np.int64)]
    bits = np.frombuffer(b"".join(cells["bits"]), np.uint64).reshape(len(cells), -1)
    node, size, part, component = (cells[c].to_numpy() for c in ("node", "size", "part", "component"))
    for rows in cells.groupby(["token", "level", "row", "column"], sort=False).indices.values():
        if len(rows) > 1:
            x, y = tree_pairs(bits[rows], size[rows], part[rows], component[rows])
            found.append(np.stack([np.minimum(node[rows[x]], node[rows[y]]), np.maximum(node[rows[x]], node[rows[y]])], axis=1))
    return pd.DataFrame(np.unique(np.concatenate(found), axis=0), columns=["a", "b"])


def _cells(rest: DataFrame) -> DataFrame:
    """Deal each group out to cells of bounded size, so that sets that may be linked meet in one.

    Linked sets lie on the same or the next level of sizes.  A level with many
    sets is cut into parts, and each pair of parts is a cell.
    """
    level = F.floor(F.log(F.col("size").cast("double")) / F.log(F.lit(WHOLE / SHARE)) + 1e-9).cast("int")
    rows = rest.withColumn("level", F.explode(F.array(level, level - 1)))
    group = Window.partitionBy("token", "level")
    rows = rows.withColumn("parts", F.ceil(F.count("*").over(group) / PART).cast("int"))
    rows = rows.withColumn("mixed", F.min("component").over(group) != F.max("component").over(group)).where("mixed").drop("mixed")
    rows = rows.withColumn("part", F.pmod(F.xxhash64("node"), F.col("parts")).cast("int")).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    return rows.withColumn("row", F.least("part", "other")).withColumn("column", F.greatest("part", "other")).drop("other", "parts")


def near_duplicates(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Every document with its number of distinct shingles and its component: the smallest key that links lead to."""
    with small_batches(documents.sparkSession):
        return _groups(documents, key, text)


def _groups(documents: DataFrame, key: str, text: str) -> DataFrame:
    spark = documents.sparkSession

    def stored(table: DataFrame) -> DataFrame:
        folder = run_folder(spark, "near-duplicates")
        table.write.parquet(folder)
        return spark.read.parquet(folder)

    rows = documents.select(F.col(key).alias("key"), as_bytes(text).alias("data"))
    profiles = stored(_profiles(rows, documents.select(key).schema[0].dataType.simpleString()))
    sketches = profiles.where("sketch is not null").select("sketch").rdd.map(lambda r: np.frombuffer(r[0], np.int64))
    sketch = sketches.treeAggregate(np.zeros(SKETCH, np.int64), lambda a, b: a + b, lambda a, b: a + b)
    profiles = profiles.where("sketch is null").drop("sketch")

    # One shuffle by shingle serves all three steps: keep those of several sets, drop repeats, describe who shares them.
    token = Window.partitionBy("token")
    shared = _postings(rows, sketch).withColumn("low", F.min("node").over(token)).withColumn("high", F.max("node").over(token))
    shared = shared.where("low <> high").drop("high").distinct()
    shared = shared.withColumn("sets", F.count("*").over(token)).withColumn("who", F.expr("bit_xor(xxhash64(node))").over(token))
    # Shingles that the same sets share bring nothing new: one of them stays.
    alike = Window.partitionBy("sets", "who", "low")
    shared = stored(shared.withColumn("chosen", F.min("token").over(alike)).where("token = chosen").select("token", "node", "size", "sets"))

    heads = profiles.groupBy("node").agg(F.min("key").alias("key"))
    described = profiles.where("bits is not null").groupBy("node").agg(F.max("bits").alias("bits"), F.max("size").alias("size"))
    described = stored(described.join(shared.select("node").distinct(), "node"))

    def compared(pairs: DataFrame) -> DataFrame:
        pairs = stored(_possible(pairs, described))
        wanted = stored(heads.join(pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct(), "node"))
        # Kept where joins by node find it; a lost part is built again from the stored tables.
        sets = _sets(_only(rows, wanted).join(wanted, "key")).repartition("node").dropDuplicates(["node"]).persist(StorageLevel.DISK_ONLY)
        found = stored(_links(pairs, sets))
        sets.unpersist()
        return found

    names, rest = None, shared.withColumn("component", F.col("node"))
    for turn in range(STAR_TURNS + 1):
        if names is not None:
            rest = rest.drop("component").join(names, "node", "left").withColumn("component", F.coalesce("component", "node"))
            # A group whose sets are all joined has nothing left to find: later turns don't shuffle it.
            several = F.min("component").over(token) != F.max("component").over(token)
            rest = stored(rest.withColumn("several", several).where("several").drop("several"))
        if turn == STAR_TURNS:
            cells = stored(_cells(rest).join(described.select("node", "bits"), "node"))
            bundle = F.pmod(F.xxhash64("token", "level", "row", "column"), F.lit(cells.count() // 20_000 + 1))
            pairs = cells.groupBy(bundle.alias("bundle")).applyInPandas(_search, "a long, b long").distinct()
        else:
            # Each set is compared with one hub of each kind: that of its largest group.
            groups, best = rest, []
            for i in range(HUBS if turn else 1):
                hub = F.min_by(F.struct("node", "size", "component"), F.xxhash64("node", F.lit(turn * HUBS + i))).over(token)
                groups = groups.withColumn(f"hub{i}", hub)
                size, component = F.col(f"hub{i}.size"), F.col(f"hub{i}.component")
                near = (F.col("component") != component) & (WHOLE * F.least("size", size) >= SHARE * F.greatest("size", size))
                best.append(F.max_by(f"hub{i}.node", F.when(near, F.struct("sets", "token"))))
            chosen = groups.groupBy(F.col("node").alias("b")).agg(F.array_compact(F.array_distinct(F.array(*best))).alias("hubs"))
            pairs = chosen.select("b", F.explode("hubs").alias("a"))
        names = connected(compared(pairs), names)
    named = heads.join(names, "node", "left").withColumn("component", F.coalesce("component", "node"))
    least = named.groupBy("component").agg(F.min("key").alias("component_id"))
    component = named.join(least, "component").select("node", "component_id")
    found = profiles.join(component, "node", "left")
    return found.select(F.col("key").alias(key), F.col("size").alias("n_shingles"), F.when(F.col("size") == 0, F.col("key")).otherwise(F.col("component_id")).alias("component_id"))
