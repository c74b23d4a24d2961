"""The raw tables the warehouse is built from, read from one folder of Parquet files."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

CARE_EXPORT = "care_export"
PERFORMANCE_EXPORT = "performance_export"
MEASURE_CATALOG = "measure_catalog"
REPORTING_PERIODS = "reporting_periods"
PAYMENT_TIERS = "payment_tiers"

# Column order of the raw multi-condition quality export.
CARE_EXPORT_COLUMNS = (
    "facility_id",
    "facility_name",
    "address",
    "city_town",
    "state",
    "zip_code",
    "county_parish",
    "telephone_number",
    "condition",
    "measure_id",
    "measure_name",
    "score",
    "sample",
    "footnote",
    "start_date",
    "end_date",
)

# Column order of the raw yearly performance export.
PERFORMANCE_EXPORT_COLUMNS = (
    "fiscal_year",
    "facility_id",
    "facility_name",
    "address",
    "city_town",
    "state",
    "zip_code",
    "county_parish",
    "weighted_normalized_clinical_outcomes_domain_score",
    "weighted_safety_domain_score",
    "weighted_person_and_community_engagement_domain_score",
    "weighted_efficiency_and_cost_reduction_domain_score",
    "total_performance_score",
)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One table stored as ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


@dataclass(frozen=True)
class RawTables:
    """The five inputs: two raw exports and three fixed lookups."""

    care_export: DataFrame
    performance_export: DataFrame
    measure_catalog: DataFrame
    reporting_periods: DataFrame
    payment_tiers: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, root: str) -> "RawTables":
        return cls(
            care_export=read_table(spark, root, CARE_EXPORT),
            performance_export=read_table(spark, root, PERFORMANCE_EXPORT),
            measure_catalog=read_table(spark, root, MEASURE_CATALOG),
            reporting_periods=read_table(spark, root, REPORTING_PERIODS),
            payment_tiers=read_table(spark, root, PAYMENT_TIERS),
        )
