import random

import pytest
from pyspark.sql import functions as F

from wardlake.operators.paging import Position, SortSpec, global_positions, page, store_sorted, stored_page
from wardlake.operators.topk import peer_lists


def make_rows(n=137, seed=4):
    rng = random.Random(seed)
    return [
        (f"{i:06d}", rng.choice([None, "AL", "TX", "NY"]), rng.choice([None, float(rng.randint(10, 60))]))
        for i in range(n)
    ]


def python_order(rows, descending):
    present = sorted([r for r in rows if r[2] is not None], key=lambda r: (r[2], r[0]), reverse=descending)
    missing = sorted([r for r in rows if r[2] is None], key=lambda r: r[0], reverse=descending)
    return [r[0] for r in present + missing]


@pytest.mark.parametrize("descending", [False, True])
def test_seek_pages_cover_everything_once(spark, descending):
    rows = make_rows()
    df = spark.createDataFrame(rows, "ccn string, state string, v double")
    spec = SortSpec("v", descending)
    seen, pos, pages = [], None, 0
    while True:
        got = page(df, spec, "ccn", 10, pos, ["ccn"]).orderBy("page_pos").collect()
        pages += 1
        seen += [r.ccn for r in got]
        if not got[-1].has_more:
            break
        pos = Position(got[-1].v, got[-1].ccn, spec)
        assert len(got) == 10
    assert seen == python_order(rows, descending)
    assert pages == 14


@pytest.mark.parametrize("descending", [False, True])
def test_global_positions_equal_the_seek_walk(spark, descending):
    rows = make_rows(301, 9)
    df = spark.createDataFrame(rows, "ccn string, state string, v double").repartition(7)
    spec = SortSpec("v", descending)
    got = [r.ccn for r in global_positions(df, spec, "ccn", "p").orderBy("p").collect()]
    positions = [r.p for r in global_positions(df, spec, "ccn", "p").collect()]
    assert got == python_order(rows, descending)
    assert sorted(positions) == list(range(1, len(rows) + 1))


@pytest.mark.parametrize("field,descending", [("v", False), ("v", True), ("ccn", False)])
def test_pages_of_a_stored_list_equal_direct_ones(spark, tmp_path, field, descending):
    df = spark.createDataFrame(make_rows(90), "ccn string, state string, v double")
    spec = SortSpec(field, descending)
    store_sorted(df, spec, "ccn", str(tmp_path), block_rows=20)
    order = df.orderBy(*spec.order("ccn")).collect()
    places = [None, *[Position(order[i][field], order[i].ccn, spec) for i in (0, 19, 20, 61, 88, 89)]]
    for where in (None, F.col("state") == "AL"):
        for position in places:
            direct = page(df if where is None else df.where(where), spec, "ccn", 7, position, ["ccn", "state"])
            stored = stored_page(spark, str(tmp_path), spec, "ccn", 7, position, ["ccn", "state"], where)
            assert sorted(map(tuple, stored.collect())) == sorted(map(tuple, direct.collect()))


def test_a_deep_page_opens_two_blocks(spark, tmp_path):
    spec = SortSpec("id")
    store_sorted(spark.range(1000), spec, "id", str(tmp_path), block_rows=50)
    found = stored_page(spark, str(tmp_path), spec, "id", 10, Position(704, 704, spec), ["id"])
    assert [r.id for r in found.orderBy("page_pos").collect()] == list(range(705, 715))
    scan = next(line for line in found._jdf.queryExecution().toString().splitlines() if "PartitionFilters" in line)
    assert "(list_block" in scan and ">= 14)" in scan and "<= 15)" in scan


def test_position_under_another_sort_is_rejected(spark):
    df = spark.createDataFrame(make_rows(5), "ccn string, state string, v double")
    with pytest.raises(ValueError):
        page(df, SortSpec("v", False), "ccn", 2, Position(1.0, "000001", SortSpec("v", True)), ["ccn"])


def test_peer_lists_match_brute_force(spark):
    rows = make_rows(211, 13)
    df = spark.createDataFrame(rows, "ccn string, state string, v double")
    k = 4
    got = {
        r.ccn: [p.ccn for p in r.peers]
        for r in peer_lists(df, "ccn", "state", "v", ["ccn", "v"], k, "peers").collect()
    }
    for ccn, state, _ in rows:
        if state is None:
            assert got[ccn] == []
            continue
        others = [r for r in rows if r[1] == state and r[0] != ccn]
        assert got[ccn] == python_order(others, False)[:k]
