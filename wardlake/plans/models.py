"""Jobs returning the warehouse models: staging views, dimensions, facts, pivot and marts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardlake.plans import warehouse as wh
from wardlake.session import run_folder
from wardlake.sources.tables import RawTables

FY = wh.DEFAULT_FISCAL_YEAR


def _raw(spark: SparkSession, root: str) -> RawTables:
    return RawTables.load(spark, root)


def stg_scores(spark: SparkSession, root: str) -> DataFrame:
    """Staging view of Bronze performance scores, all fiscal years."""
    return wh.stage(_raw(spark, root)).scores


def stg_hospital_attributes(spark: SparkSession, root: str) -> DataFrame:
    """Staging view of Bronze ED hospitals."""
    return wh.stage(_raw(spark, root)).hospitals


def stg_ed_readings(spark: SparkSession, root: str) -> DataFrame:
    """Staging view of Bronze ED readings, all reporting windows."""
    return wh.stage(_raw(spark, root)).readings


def ed_summary_pivot(spark: SparkSession, root: str, fy: int = FY) -> DataFrame:
    """One fiscal year's ED readings pivoted to one row per hospital."""
    return wh.build(_raw(spark, root), [fy]).ed_summary.drop(wh.YEAR)


def dim_hospital(spark: SparkSession, root: str, fy: int = FY) -> DataFrame:
    """Conformed hospital dimension for one fiscal year."""
    return wh.build(_raw(spark, root), [fy]).dim_hospital.drop(wh.YEAR)


def dim_measure(spark: SparkSession, root: str) -> DataFrame:
    """The measure catalog with its hash key."""
    return wh.dim_measure(_raw(spark, root).measure_catalog)


def dim_fiscal_period(spark: SparkSession, root: str) -> DataFrame:
    """Reporting periods with their hash key."""
    return wh.dim_fiscal_period(_raw(spark, root).reporting_periods)


FACT_ED_COLUMNS = (
    "hospital_key",
    "measure_key",
    "period_key",
    "reported_value",
    "score_raw",
    "sample_size",
    "footnote_code",
)
FACT_DOMAIN_COLUMNS = ("hospital_key", "measure_key", "fiscal_period_key", "fiscal_year", "domain", "domain_score")
FACT_PERFORMANCE_COLUMNS = (
    "hospital_key",
    "fiscal_year",
    "total_performance_score",
    "synthetic_tier_label",
    "synthetic_adjustment_rate",
    "estimated_dollar_impact_synthetic",
    "payment_adjustment_factor",
)


def fact_ed_measure(spark: SparkSession, root: str, fy: int = FY) -> DataFrame:
    """One fiscal year's ED readings keyed to hospital, measure and period."""
    return wh.build(_raw(spark, root), [fy]).fact_ed_measure.select(*FACT_ED_COLUMNS)


def fact_domain_score(spark: SparkSession, root: str, fy: int = FY) -> DataFrame:
    """One fiscal year's four domain scores per hospital, unpivoted and keyed."""
    return wh.build(_raw(spark, root), [fy]).fact_domain_score.select(*FACT_DOMAIN_COLUMNS)


def fact_performance(spark: SparkSession, root: str, fy: int = FY, base: float = wh.DEFAULT_BASE_REVENUE) -> DataFrame:
    """One fiscal year's total score per hospital with its synthetic tier and impact."""
    return wh.build(_raw(spark, root), [fy], base).fact_performance.select(*FACT_PERFORMANCE_COLUMNS)


def mart(spark: SparkSession, root: str, fy: int = FY, ranks: bool = True) -> DataFrame:
    """The wide per-hospital mart for one fiscal year (not stored).

    ``ranks=False`` leaves the two percentile columns null and skips computing them.
    """
    return wh.build_mart(_raw(spark, root), fy, ranks=ranks)


def ed_vs_performance_mart(spark: SparkSession, root: str, fy: int = FY) -> DataFrame:
    """Build the mart for one fiscal year and store it as a table; returns the stored table."""
    path = run_folder(spark, f"mart_ed_performance_vs_hvbp_{fy}")
    mart(spark, root, fy).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def mart_all_years(spark: SparkSession, root: str) -> DataFrame:
    """The mart for every fiscal year of the reporting calendar, stored partitioned by report year."""
    out = wh.build_mart_all_years(_raw(spark, root))
    path = run_folder(spark, "mart_all_years")
    out.write.mode("overwrite").partitionBy(wh.YEAR).parquet(path)
    return spark.read.schema(out.schema).parquet(path).select(*out.columns)
