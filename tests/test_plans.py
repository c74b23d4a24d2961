import os
import subprocess
import sys
from pyspark.sql import functions as F

from wardlake.operators.paging import SortSpec, page
from wardlake.operators.tiers import attach_tier
from wardlake.operators.topk import top_k_per_group
from wardlake.plans import warehouse as wh
from wardlake.sources.tables import RawTables


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_tier_lookup_joins_on_equal_keys(spark):
    scores = spark.range(1000).select(F.col("id").cast("double").alias("s"))
    # tier thresholds made up for the test
    tiers = spark.createDataFrame([(0.0, "low", 0.0), (50.0, "high", 0.01)], "min_score double, tier_label string, adjustment_rate double")
    plan = plan_of(attach_tier(scores, "s", tiers))
    assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan


def test_page_is_a_top_k(spark):
    df = spark.range(1000).select(F.col("id").cast("string").alias("ccn"), (F.col("id") % 7).cast("double").alias("v"))
    out = page(df, SortSpec("v", False), "ccn", 10, None, ["ccn"])
    assert "TakeOrderedAndProject" in plan_of(out)


def test_top_k_per_group_limits_before_the_shuffle(spark):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        df = spark.range(1000).select((F.col("id") % 3).alias("g"), F.col("id").alias("v"))
        out = top_k_per_group(df, ["g"], [F.col("v").desc()], 5)
        assert "WindowGroupLimit" in plan_of(out)
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_mart_runs_no_python_over_rows(spark, sf001):
    mart = wh.build_mart(RawTables.load(spark, sf001), ranks=False)
    text = plan_of(mart)
    assert "PythonUDF" not in text and "ArrowEvalPython" not in text and "BatchEvalPython" not in text


def test_reporting_windows_are_filtered_by_the_parquet_scan(spark, sf001):
    readings = wh.stage_for_years(RawTables.load(spark, sf001), [2026]).readings
    before = spark.conf.get("spark.sql.maxMetadataStringLength")
    try:
        spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
        scan = next(line for line in readings._jdf.queryExecution().toString().splitlines() if "PushedFilters" in line)
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", before)
    assert "EqualTo(start_date,01/01/2024)" in scan and "EqualTo(end_date,12/31/2024)" in scan
