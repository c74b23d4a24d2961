"""The warehouse as stored tables: built once, then read by lists, profiles and peer comparisons of any year.

A warehouse folder holds one Parquet table for each model.  Models that differ
between fiscal years are partitioned by ``report_year``, so a reader of one year
opens its files only, and a year is stored again without touching the others.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlake.plans import bronze, ingest, landing, models, staging
from wardlake.plans import warehouse as wh
from wardlake.session import run_folder
from wardlake.sources.csv_io import read_text_csv, write_csv
from wardlake.sources.tables import CARE_EXPORT_COLUMNS, PERFORMANCE_EXPORT_COLUMNS, RawTables

YEARLY = ("dim_hospital", "fact_ed_measure", "fact_domain_score", "fact_performance", wh.MART)
COMMON = ("dim_measure", "dim_fiscal_period")


def yearly_models(staged: wh.Staged, years: Sequence[int]) -> dict[str, DataFrame]:
    """The models of ``years`` by name, each with ``report_year``."""
    w = wh.build_staged(staged, years)
    return {
        "dim_hospital": w.dim_hospital,
        "fact_ed_measure": w.fact_ed_measure.select(*models.FACT_ED_COLUMNS, wh.YEAR),
        "fact_domain_score": w.fact_domain_score.select(*models.FACT_DOMAIN_COLUMNS, wh.YEAR),
        "fact_performance": w.fact_performance.select(*models.FACT_PERFORMANCE_COLUMNS, wh.YEAR),
        wh.MART: wh.mart(w),
    }


def staged_once(raw: RawTables, years: Sequence[int]) -> wh.Staged:
    """The staging views that all models read, computed once."""
    staged = wh.stage_for_years(wh.checked_lookups(raw), years)
    return replace(staged, **{part: getattr(staged, part).checkpoint(eager=True) for part in ("scores", "hospitals", "readings")})


def store_warehouse(spark: SparkSession, raw: RawTables, folder: str, years: Sequence[int] | None = None) -> dict[str, DataFrame]:
    """Build and store all models for ``years`` (the whole reporting calendar when None); returns them as stored.

    What the folder held before is replaced, in all years.
    """
    years = wh.calendar_years(raw.reporting_periods) if years is None else list(years)
    staged = staged_once(raw, years)
    common = {"dim_measure": wh.dim_measure(staged.measure_catalog), "dim_fiscal_period": wh.dim_fiscal_period(staged.reporting_periods)}
    for name, table in common.items():
        table.write.mode("overwrite").parquet(f"{folder}/{name}")
    for name, table in yearly_models(staged, years).items():
        # Whole files for each year; adaptive execution splits large ones.
        table.hint("rebalance", F.col(wh.YEAR)).write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(wh.YEAR).parquet(f"{folder}/{name}")
    return load(spark, folder)


def store_year(spark: SparkSession, raw: RawTables, folder: str, fy: int) -> dict[str, DataFrame]:
    """Build one fiscal year anew and replace it in a stored warehouse; the files of other years stay."""
    for name, table in yearly_models(staged_once(raw, [fy]), [fy]).items():
        # Written to the year's own folder, so that a year left without rows is emptied too.
        table.drop(wh.YEAR).write.mode("overwrite").parquet(f"{folder}/{name}/{wh.YEAR}={fy}")
    return load(spark, folder)


def load(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The stored tables by name."""
    return {name: spark.read.parquet(f"{folder}/{name}") for name in (*YEARLY, *COMMON)}


def of_year(tables: Mapping[str, DataFrame], fy: int) -> dict[str, DataFrame]:
    """The stored tables as built for one fiscal year; only its files are read."""
    return {name: table.where(F.col(wh.YEAR) == fy).drop(wh.YEAR) if wh.YEAR in table.columns else table for name, table in tables.items()}


def stored_warehouse(spark: SparkSession, root: str, fy: int = models.FY) -> DataFrame:
    """Store the warehouse of one fiscal year and list its tables: name, row count and sorted column names."""
    tables = store_warehouse(spark, RawTables.load(spark, root), run_folder(spark, "warehouse"), [fy])
    out = None
    for name, table in of_year(tables, fy).items():
        columns = F.array(*[F.lit(c) for c in sorted(table.columns)])
        row = table.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count", columns.alias("column_names"))
        out = row if out is None else out.unionByName(row)
    return out


def warehouse_all_years(spark: SparkSession, root: str) -> DataFrame:
    """Store the warehouse of every fiscal year and count each table's rows by year (null for tables without years)."""
    raw = RawTables.load(spark, root)
    tables = store_warehouse(spark, raw, run_folder(spark, "warehouse"))
    years = raw.reporting_periods.select(F.col("fiscal_year").cast("int").alias(wh.YEAR)).distinct()
    out = None
    for name, table in tables.items():
        if wh.YEAR in table.columns:
            counts = years.join(table.groupBy(wh.YEAR).agg(F.count(F.lit(1)).alias("n")), wh.YEAR, "left")
        else:
            counts = table.agg(F.count(F.lit(1)).alias("n")).withColumn(wh.YEAR, F.lit(None).cast("int"))
        rows = counts.select(F.lit(name).alias("table_name"), wh.YEAR, F.coalesce("n", F.lit(0)).alias("row_count"))
        out = rows if out is None else out.unionByName(rows)
    return out


def csv_to_mart(
    spark: SparkSession,
    care_csv: str,
    performance_csv: str,
    lookups: Mapping[str, DataFrame],
    folder: str,
    fy: int = models.FY,
    min_scores: int = 2000,
    min_hospitals: int = 3000,
    min_readings: int = 20000,
    halt: bool = True,
) -> DataFrame:
    """From folders of raw CSV exports to the stored wide hospital table in one run.

    Each step reads what the one before it wrote: landing extracts,
    standardized extracts, Bronze tables, wide table.  With ``halt``, the first
    Bronze table that breaks a rule raises an error naming all its failures,
    and neither it nor the wide table is written; otherwise failures are
    logged.  ``lookups`` holds measure_catalog, reporting_periods and payment_tiers.
    """

    def extract(name: str, table: DataFrame) -> DataFrame:
        path = run_folder(spark, name)
        write_csv(table, path, "gzip")
        return read_text_csv(spark, path, table.columns)

    care = read_text_csv(spark, care_csv, CARE_EXPORT_COLUMNS)
    performance = read_text_csv(spark, performance_csv, PERFORMANCE_EXPORT_COLUMNS)
    hospitals = extract("ed_landing_hospitals", landing.landing_hospitals(care))
    hospitals = extract("ed_standardized_hospitals", landing.standardize_hospitals(hospitals))
    readings = extract("ed_landing_readings", landing.landing_readings(care))
    readings = extract("ed_standardized_readings", bronze.landed_readings_text(landing.standardize_readings(readings)))

    loads = (
        (bronze.bronze_scores(performance), bronze.PERFORMANCE_SCORES.with_min_rows(min_scores), "bronze_performance_scores"),
        (bronze.bronze_hospitals(hospitals), bronze.HOSPITAL_REFERENCE.with_min_rows(min_hospitals), "bronze_hospitals"),
        (bronze.clean(readings, bronze.ED_MEASURES), bronze.ED_MEASURES.with_min_rows(min_readings), "bronze_readings"),
    )
    scores, hospitals, readings = (ingest.land(table, contract, name, halt) for table, contract, name in loads)

    small = wh.checked_lookups(RawTables(care, performance, **lookups))
    staged = wh.Staged(
        scores=staging.stg_scores(scores),
        hospitals=staging.stg_hospital_attributes(hospitals),
        readings=staging.stg_ed_readings(readings),
        measure_catalog=small.measure_catalog,
        reporting_periods=small.reporting_periods,
        payment_tiers=small.payment_tiers,
    )
    path = f"{folder}/{wh.MART}"
    wh.mart(wh.build_staged(staged, [fy])).drop(wh.YEAR).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
