"""Jobs over small hand-made tables whose results are worked out by hand.

All hospitals, scores and readings are made up for the tests.
"""

import math

import pytest
from pyspark.sql import functions as F

from wardlake.functions.formatting import shortest_decimal
from wardlake.operators import dedupe
from wardlake.operators.quality import QualityGateError, Unique
from wardlake.operators.tiers import attach_tier
from wardlake.plans import audits, reports
from wardlake.plans.landing import standardize_all_readings
from wardlake.sources.tables import CARE_EXPORT_COLUMNS, PERFORMANCE_EXPORT_COLUMNS


def test_shortest_decimal(spark):
    cases = {6.0: "6.0", 12.25: "12.25", 0.00001: "0.00001", -0.000125: "-0.000125", 0.0: "0.0", 12345678.5: "12345678.5", 2e9: "2000000000.0"}
    df = spark.createDataFrame([(v,) for v in [*cases, None, float("nan")]], "v double")
    found = [r[0] for r in df.select(shortest_decimal(F.col("v"))).collect()]
    assert found == [*cases.values(), None, None]


def test_tiers_of_any_number(spark):
    tiers = spark.range(20_000).select((F.col("id") * 0.5).alias("min_score"), F.col("id").cast("string").alias("tier_label"), F.lit(0.0).alias("adjustment_rate"))
    scores = spark.createDataFrame([(-1.0,), (0.0,), (0.49,), (0.5,), (777.7,), (1e6,), (None,)], "s double")
    found = {r["s"]: r["tier_label"] for r in attach_tier(scores, "s", tiers).collect()}
    assert found == {-1.0: None, 0.0: "0", 0.49: "0", 0.5: "1", 777.7: "1555", 1e6: "19999", None: None}
    assert attach_tier(scores, "s", tiers.limit(0)).where("tier_label is not null").isEmpty()


def test_unique_checks_count_keys_that_repeat(spark):
    df = spark.createDataFrame([("a", 1), ("a", 1), ("a", 1), ("b", 1), (None, 2), (None, 2)], "k string, n int")
    rules = [Unique.on("k"), Unique.on("k", "n"), Unique("none", ("n",))]
    found = sorted(map(tuple, audits._unique_checks(df, rules, "m").collect()))
    assert found == [("m", "none", False, 2), ("m", "unique[k,n]", False, 2), ("m", "unique[k]", False, 1)]
    assert [tuple(r) for r in audits._unique_checks(df.limit(0), rules[:1], "m").collect()] == [("m", "unique[k]", True, 0)]


def test_measure_trends_skip_years_without_a_value(spark):
    history = spark.createDataFrame(
        [("a", "OP_22", 2020, 4.0), ("a", "OP_22", 2021, None), ("a", "OP_22", 2022, 3.0), ("a", "EDV", 2022, None), ("b", "OP_22", 2022, 1.0)],
        "ccn string, measure_id string, fiscal_year int, reported_value double",
    )
    scores = spark.createDataFrame([("a", 2020, 30.0), ("a", 2022, 35.0)], "ccn string, fiscal_year int, total_performance_score double")
    catalog = spark.createDataFrame([("OP_22", "lower_is_better"), ("EDV", "not_applicable")], "measure_id string, direction string")
    found = {tuple(r)[:3]: tuple(r)[3:] for r in reports.measure_trend(history, scores, catalog).collect()}
    assert found == {
        ("a", "OP_22", 2020): (4.0, None, None, None, None, None),
        ("a", "OP_22", 2021): (None, 2020, 4.0, None, None, None),
        ("a", "OP_22", 2022): (3.0, 2020, 4.0, -1.0, 5.0, True),
        ("a", "EDV", 2022): (None, None, None, None, None, None),
        ("b", "OP_22", 2022): (1.0, None, None, None, None, None),
    }


@pytest.fixture
def export(spark, tmp_path):
    """A folder with a performance export: two good rows and three that break a rule."""
    rows = [
        dict(fiscal_year="2023", facility_id="10001", total_performance_score=" 40.5 "),
        dict(fiscal_year="2024", facility_id="010001", total_performance_score="41"),
        dict(fiscal_year="2024", facility_id="0100011", total_performance_score="42"),
        dict(fiscal_year="20x4", facility_id="010002", total_performance_score="43"),
        dict(fiscal_year="2024", facility_id="010003", total_performance_score="143"),
    ]
    schema = ", ".join(f"{c} string" for c in PERFORMANCE_EXPORT_COLUMNS)
    spark.createDataFrame([tuple(r.get(c) for c in PERFORMANCE_EXPORT_COLUMNS) for r in rows], schema).write.parquet(f"{tmp_path}/performance_export.parquet")
    return str(tmp_path)


def test_readings_are_not_sorted_before_they_are_shuffled(spark):
    row = {c: "x" for c in CARE_EXPORT_COLUMNS}
    rows = [{**row, "score": s, "facility_id": i} for s, i in [("2", "1"), ("1", "1"), ("3", None), (None, None), ("4", "2")]]
    raw = spark.createDataFrame([tuple(r[c] for c in CARE_EXPORT_COLUMNS) for r in rows], ", ".join(f"{c} string" for c in CARE_EXPORT_COLUMNS))
    found = standardize_all_readings(raw)
    assert sorted((r["facility_id"] or "", r["score_raw"] or "") for r in found.collect()) == [("", ""), ("000001", "1"), ("000002", "4")]
    plan = standardize_all_readings(raw)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "Sort" not in plan.split("Exchange")[1]


def test_large_tables_are_dealt_to_more_tasks(spark, monkeypatch):
    columns = ", ".join(f"cast(id div 2 as string) {c}" for c in CARE_EXPORT_COLUMNS)
    raw = spark.range(400).selectExpr(*columns.split(", "))
    monkeypatch.setattr(dedupe, "ROWS_PER_TASK", 10)
    found = standardize_all_readings(raw)
    assert found.count() == 200
    assert found.rdd.getNumPartitions() == 40


def test_hospitals_are_counted_where_their_readings_are(spark):
    row = {c: "x" for c in CARE_EXPORT_COLUMNS} | {"end_date": "12/31/2024"}
    rows = [{**row, "facility_id": i, "score": s} for i, s in [("1", "5"), ("000001", "6"), ("2", "N/A"), ("2", "N/A")]]
    raw = spark.createDataFrame([tuple(r[c] for c in CARE_EXPORT_COLUMNS) for r in rows], ", ".join(f"{c} string" for c in CARE_EXPORT_COLUMNS))
    found = reports.availability(standardize_all_readings(raw))
    assert [tuple(r) for r in found.collect()] == [("x", "x", 2024, 3, 2, 2, 2 / 3)]
    # One shuffle deals the readings, the other gathers the counts.
    assert reports.availability(standardize_all_readings(raw))._jdf.queryExecution().executedPlan().toString().count("Exchange") == 2
