"""Joins and searches against brute force over small rows that the tests build."""

import random
from collections import defaultdict

import numpy as np
import pytest

from wardlake.llm import decontamination, ngram_join, topk
from wardlake.llm.components import connected


def shingle_sets(texts):
    sets = {}
    for key, text in texts:
        words = (text or "").lower().split()
        sets[key] = {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()
    return sets


def brute_components(sets):
    names = {k: k for k in sets}

    def find(k):
        while names[k] != k:
            k = names[k]
        return k

    keys = sorted(sets)
    for i, a in enumerate(keys):
        for b in keys[i + 1 :]:
            both = len(sets[a] & sets[b])
            if both and 100 * both >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((find(a), find(b)))
                names[high] = low
    return {k: find(k) for k in sets}


@pytest.fixture(scope="module")
def texts():
    """Random texts, chains of edited copies, exact copies, a passage that many share, and odd rows."""
    rng = random.Random(3)
    vocabulary = [f"w{i}" for i in range(300)]

    def text(n):
        return [rng.choice(vocabulary) for _ in range(n)]

    passage, found = text(30), []
    for _ in range(25):
        found.append(text(rng.randint(20, 90)))
        found.append(text(40) + passage)
    for _ in range(4):
        words = text(80)
        for _ in range(12):
            found.append(list(words))
            words[rng.randrange(80)] = "changed"
    rows = [" ".join(words) for words in found]
    rows += [rows[0], rows[0], None, "", "  \n ", "one two", "one two", "ONE two", "one two three", "x " * 500]
    return list(enumerate(rows))


def test_near_duplicates_equal_brute_force(spark, texts, monkeypatch):
    monkeypatch.setattr(ngram_join, "PART", 20)  # large groups are searched in parts
    df = spark.createDataFrame([(k, t, "x", 1) for k, t in texts], "doc_id long, text string, token string, size int")
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in ngram_join.near_duplicates(df).collect()}
    sets = shingle_sets(texts)
    components = brute_components(sets)
    assert found == {k: (len(sets[k]), components[k]) for k in sets}


def test_near_duplicates_of_nothing(spark):
    df = spark.createDataFrame([], "doc_id long, text string")
    assert ngram_join.near_duplicates(df).collect() == []


def test_tree_finds_every_linked_pair():
    rng = np.random.default_rng(5)
    base = np.unique(rng.integers(0, 1 << 62, 300).astype(np.uint64))
    sets = [np.sort(rng.choice(base, n, replace=False)) for n in rng.integers(200, 290, 40)] + [np.unique(rng.integers(0, 1 << 62, 250).astype(np.uint64)) for _ in range(40)]
    size = np.array([len(s) for s in sets])
    x, y = ngram_join.tree_pairs(np.stack([ngram_join.bitmap(s) for s in sets]), size, np.zeros(len(sets), int), np.arange(len(sets)))
    offered = {tuple(sorted(p)) for p in zip(x.tolist(), y.tolist())}
    wanted = {(i, j) for i in range(len(sets)) for j in range(i + 1, len(sets)) if ngram_join.linked(sets[i], sets[j])}
    assert wanted and wanted <= offered
    assert not any(i < 40 <= j for i, j in offered)  # unrelated sets are pruned


def test_components_of_long_chains(spark):
    links = [(i, i + 1) for i in range(0, 40)] + [(101, 100), (100, 102), (100, 102), (7, 7)]
    found = {r["node"]: r["component"] for r in connected(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(41)} | {i: 100 for i in (100, 101, 102)}


def brute_hits(text, items, window):
    words = decontamination.words((text or "").encode())
    hit, found = set(), set()
    for item, body in items:
        own = decontamination.words((body or "").encode())
        for start in range(max(len(own) - window, 0) + 1 if own else 0):
            p = own[start : start + window]
            for at in range(len(words) - len(p) + 1):
                if words[at : at + len(p)] == p:
                    hit.update(range(at, at + len(p)))
                    found |= {str(item)} - {"None"}
    return len(words), len(hit), sorted(found)


@pytest.mark.parametrize("block", [50_000, 7])
def test_decontamination_equals_brute_force(spark, block):
    rng = random.Random(9)
    items = [(i, " ".join(rng.choice("abcd") for _ in range(n))) for i, n in enumerate((6, 9, 4, 4, 2, 1, 12))]
    items = [(i, t.replace("d", "Dé")) for i, t in items if i != 5] + [(50, None), (51, "..."), (1, items[1][1]), (None, "q r s t u")]
    texts = [" ".join(rng.choice("abcd") for _ in range(n)).replace("d", rng.choice(["dé", "DÉ", "x"])) for n in (0, 1, 3, 30, 300, 300)] + [None, items[0][1].upper() + "!!", "q, r; s T u"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    marked = decontamination.mark(docs, spark.createDataFrame(items, "item_id long, text string"), window=4, block_patterns=block)
    rows = marked.select("doc_id", "hits.n_words", decontamination.hit_words(marked["hits"]).alias("n"), "hits.items").collect()
    assert {r[0]: (r[1], r[2], r[3]) for r in rows} == {i: brute_hits(t, items, 4) for i, t in enumerate(texts)}


def test_hits_are_the_same_across_the_pieces_of_a_long_text(monkeypatch):
    text = ("one two three four five six " * 40).encode()
    tables = decontamination.build([("a", (b"six", b"one", b"two")), ("b", (b"two", b"one"))])
    whole = decontamination.scan(text, tables)
    monkeypatch.setattr(decontamination, "slices", lambda data: (data[i : i + 28] for i in range(0, len(data), 28)))
    assert decontamination.scan(text, tables) == whole


def test_top_k_equals_brute_force(spark):
    rng = np.random.default_rng(2)
    vectors = [(i, [round(float(x), 2) for x in rng.normal(0, 0.4, 6)]) for i in range(120)]
    vectors += [(i + 200, vectors[0][1]) for i in range(9)]  # ties
    odd = [(500, None), (501, []), (502, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (503, [float("nan")] * 6), (504, [float("inf")] + [0.0] * 5), (None, [9.0] * 6)]
    df = spark.createDataFrame(vectors + odd, "vec_id long, embedding array<float>")
    found = defaultdict(list)
    rows = topk.top_k(df, df.where("vec_id % 10 = 0"), block_rows=50, block_queries=5).orderBy("query_id", "rank").collect()
    for r in rows:
        found[r["query_id"]].append((r["vec_id"], r["score"]))
    values = {i: np.floor(np.array(v, np.float32).astype(float) * 256).astype(int) for i, v in vectors}
    for q in (i for i in values if i % 10 == 0):
        scores = sorted((-int(values[q] @ v), i) for i, v in values.items() if i != q)[:5]
        assert found.pop(q) == [(i, -s) for s, i in scores]
    assert not found


def test_top_k_with_few_rows(spark):
    df = spark.createDataFrame([(1, [0.5]), (2, [-0.5])], "vec_id long, embedding array<double>")
    assert [tuple(r) for r in topk.top_k(df, df.where("vec_id = 1")).collect()] == [(1, 1, 2, -128 * 128)]
    assert topk.top_k(df.limit(0), df).collect() == []
