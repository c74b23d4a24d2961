"""Merges into tables stored by key, in batches and from streams."""

from __future__ import annotations

import os

import pytest
from wardlake.sources.keyed import merge_keyed, part_of, read_keyed
from wardlake.sources.tables import PERFORMANCE_EXPORT_COLUMNS


def files(folder) -> dict[str, float]:
    return {os.path.join(d, f): os.path.getmtime(os.path.join(d, f)) for d, _, names in os.walk(folder) for f in names if f.endswith(".parquet")}


def test_reading_some_partitions_skips_the_others(spark, tmp_path):
    path = str(tmp_path / "t")
    merge_keyed(spark, path, spark.range(100), ["id"], lambda old, new: old.union(new))
    part = spark.range(1).select(part_of(["id"])).collect()[0][0]
    some = read_keyed(spark, path, [part])
    assert 0 < some.count() < 100
    plan = some._jdf.queryExecution().toString()
    assert "PartitionFilters: [isnotnull(key_part" in plan or "PartitionFilters: [(key_part" in plan


def test_an_empty_delivery_changes_nothing(spark, tmp_path):
    assert merge_keyed(spark, str(tmp_path / "t"), spark.range(0), ["id"], lambda old, new: new) == []


@pytest.fixture
def landing(tmp_path):
    """Writes made-up score files, one after another."""
    folder = tmp_path / "landing"
    folder.mkdir()

    def land(name: str, at: int, *rows: tuple[str, str, str]) -> None:
        lines = [",".join(PERFORMANCE_EXPORT_COLUMNS)]
        lines += [",".join([year, ccn, "Mercy", "1 Road", "Town", "AL", "01234", "", "1", "2", "3", "4", score]) for year, ccn, score in rows]
        (folder / name).write_text("\n".join(lines) + "\n")
        os.utime(folder / name, (at, at))

    return folder, land
