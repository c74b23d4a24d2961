"""Hard negatives against a full sort of all scores."""

import math

import numpy as np
import pytest

from wardlake.llm import hard_negatives as hn

SCHEMA = "vec_id long, embedding array<float>, label int, id string"


def direct(rows, anchor_ids):
    usable = [(i, label, np.floor(256 * np.array(v, np.float64)).astype(np.int64)) for i, v, label, _ in rows if None not in (i, v, label) and all(x is not None and math.isfinite(x) for x in v)]
    found = set()
    for anchor, label, values in usable:
        if anchor not in anchor_ids:
            continue
        others = sorted((-int(v @ values), i, own) for i, own, v in usable if i != anchor and len(v) == len(values))
        for positive, name, _ in [o for o in others if o[2] == label][:5]:
            window = [o for o in others if o[2] != label and -30 * positive <= -100 * o[0] <= -90 * positive]
            found |= {(anchor, name, rank + 1, i, -positive, -score) for rank, (score, i, _) in enumerate(window[:10])}
    return found


@pytest.mark.parametrize("spread", [0.1, 1.0])
def test_equals_a_full_sort(spark, monkeypatch, spread):
    monkeypatch.setattr(hn, "LEAST_ROWS", 100)
    pick = np.random.default_rng(7)
    centres = pick.standard_normal((6, 8))
    vectors = (centres[pick.integers(0, 6, 600)] + spread * pick.standard_normal((600, 8))) * pick.lognormal(0, 0.7, (600, 1))
    vectors[:150] = vectors[0]  # copies of one vector, so that scores tie
    rows = [(i, v.tolist(), int(label), "x") for i, (v, label) in enumerate(zip(vectors.astype(np.float32), pick.integers(0, 3, 600), strict=True))]
    table = spark.createDataFrame(rows, SCHEMA)
    found = [tuple(r) for r in hn.hard_negatives(table, table.where("vec_id % 20 = 0")).collect()]
    assert len(found) == len(set(found)) and set(found) == direct(rows, set(range(0, 600, 20)))


def test_odd_rows(spark):
    nan, inf = float("nan"), float("inf")
    good = [(i, [1.0 - i / 50, i / 50], i % 2, None) for i in range(20)]
    odd = [(100, None, 1, None), (101, [1.0, None], 1, None), (102, [nan, 1.0], 1, None), (103, [inf, 1.0], 1, None), (104, [1.0, 1.0], None, None), (None, [1.0, 1.0], 1, None)]
    odd += [(105, [0.0, 0.0], 0, None), (106, [1.0], 1, None), (107, [-1.0, -1.0], 1, None), (108, [], 1, None)]
    table = spark.createDataFrame(good + odd, SCHEMA)
    found = {tuple(r) for r in hn.hard_negatives(table, table).collect()}
    assert found == direct([r for r in good + odd if r[1] != []], set(range(200))) and found


def test_empty_table(spark):
    table = spark.createDataFrame([], SCHEMA)
    assert hn.hard_negatives(table, table).count() == 0


def test_coordinates_leave_few_rows_to_score():
    pick = np.random.default_rng(1)
    centres = pick.standard_normal((50, 16))
    vectors = np.floor((centres[pick.integers(0, 50, 20_000)] + 0.1 * pick.standard_normal((20_000, 16))) * pick.lognormal(0, 1, (20_000, 1)) * 60).astype(np.int64)
    ids, labels = np.arange(20_000), pick.integers(0, 3, 20_000)
    index = hn.LengthBuckets(ids, labels, vectors)
    search, best, _ = index.search(ids[:50], labels[:50], vectors[:50], np.full(50, hn.LEAST), np.full(50, hn.MOST), 5, True)
    for i in range(50):
        scores = np.where((labels == labels[i]) & (ids != i), vectors @ vectors[i], hn.LEAST)
        assert best[search == i].tolist() == np.lexsort((ids, -scores))[:5].tolist()
    assert index.scored < 0.05 * 50 * len(ids)
