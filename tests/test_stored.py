"""The stored warehouse, the run from CSV, and the findings that read all years."""

from __future__ import annotations

import os
from collections import Counter

import pytest

from wardlake.operators.quality import QualityGateError
from wardlake.plans import audits, models, retrieval, stored
from wardlake.sources.tables import RawTables


def counted(df) -> Counter:
    return Counter(map(str, df.select(*sorted(df.columns)).collect()))


@pytest.fixture(scope="module")
def root(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="module")
def mart(spark, root):
    return counted(models.ed_vs_performance_mart(spark, root))


@pytest.fixture(scope="module")
def warehouse(spark, root, tmp_path_factory):
    """All years, stored twice: storing again doubles no row."""
    folder = str(tmp_path_factory.mktemp("warehouse"))
    raw = RawTables.load(spark, root)
    stored.store_warehouse(spark, raw, folder, [2019, 2026])
    return folder, stored.store_warehouse(spark, raw, folder)


@pytest.mark.parametrize("fy", [2026, 2020])
def test_stored_tables_equal_the_models_of_any_year(spark, root, warehouse, fy):
    tables = stored.of_year(warehouse[1], fy)
    assert len(tables) == 7
    for name, table in tables.items():
        direct = getattr(models, name)(spark, root, *([fy] if name in stored.YEARLY else []))
        assert dict(table.dtypes) == dict(direct.dtypes)
        assert counted(table) == counted(direct), name


@pytest.mark.parametrize("fy", [2026, 2020])
def test_readers_get_the_same_rows_from_stored_tables(spark, root, warehouse, fy):
    jobs = (retrieval.hospital_list_page, retrieval.keyset_page_walk, retrieval.hospital_profiles, retrieval.hospital_measure_detail, retrieval.peer_comparisons)
    for job in jobs:
        found = counted(job(spark, root, fy, stored=warehouse[1]))
        assert found and found == counted(job(spark, root, fy)), job.__name__


def test_readers_open_the_files_of_their_year_only(warehouse):
    mart = stored.of_year(warehouse[1], 2020)["ed_vs_performance_mart"]
    assert "PartitionFilters: [isnotnull(report_year" in mart._jdf.queryExecution().toString()


def test_storing_one_year_again_leaves_the_others(spark, root, warehouse):
    folder, tables = warehouse

    def files(year: str) -> dict[str, int]:
        return {f: os.stat(os.path.join(d, f)).st_ino for d, _, names in os.walk(folder) if f"report_year={year}" in d for f in names if f.endswith("parquet")}

    before, rows = files("2025"), {name: counted(table) for name, table in tables.items()}
    old = files("2024")
    again = stored.store_year(spark, RawTables.load(spark, root), folder, 2024)
    assert files("2025") == before and not files("2024").items() & old.items()
    assert {name: counted(table) for name, table in again.items()} == rows


def test_probable_hospitals_of_unmatched_ids(spark):
    hospitals = spark.createDataFrame(
        [("000001", "Mercy  Hospital", "AL", "01234"), ("000002", "MERCY hospital", "al", "01234"), ("000003", None, "AL", "01234"), ("000004", "Hope", "AL", "99999")],
        "ccn string, hospital_name string, state string, zip_code string",
    )
    scores = spark.createDataFrame(
        [
            ("900001", 2023, "mercy hospital", "AL", "1234"),
            ("900001", 2024, "Mercy Hospital", "AL", "1234"),
            ("900002", 2023, None, "AL", "01234"),
            ("000004", 2023, "Hope", "AL", "99999"),
            (None, 2023, "Hope", "AL", "99999"),
        ],
        "ccn string, fiscal_year int, hospital_name string, state string, zip_code string",
    )
    assert sorted(map(tuple, audits.probable_matches(scores, hospitals).collect())) == [
        ("900001", 2, "000001", "Mercy  Hospital"),
        ("900001", 2, "000002", "MERCY hospital"),
        ("900002", 1, None, None),
    ]
