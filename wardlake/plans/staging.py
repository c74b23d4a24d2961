"""Staging views over Bronze: hospital id as a padded ``ccn``, trimmed text, final types.

Staging stays lazy; Catalyst inlines it into whatever reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlake.functions.numbers import plain_double, rounded_int
from wardlake.functions.text import pad_key, strip_ws
from wardlake.plans.bronze import DOMAIN_SCORES, TOTAL_SCORE


def stg_scores(bronze_scores: DataFrame) -> DataFrame:
    """One row per Bronze score row: ccn, int year, trimmed attributes, double scores."""
    return bronze_scores.select(
        pad_key("facility_id").alias("ccn"),
        F.col("fiscal_year").cast("int").alias("fiscal_year"),
        strip_ws("facility_name").alias("hospital_name"),
        strip_ws("state").alias("state"),
        strip_ws("city").alias("city"),
        strip_ws("county").alias("county"),
        strip_ws("zip_code").alias("zip_code"),
        *[F.col(c).cast("double").alias(c) for c in DOMAIN_SCORES],
        F.col(TOTAL_SCORE).cast("double").alias(TOTAL_SCORE),
    )


def stg_hospital_attributes(bronze_hospitals: DataFrame) -> DataFrame:
    """One row per Bronze hospital: ccn and trimmed attributes."""
    return bronze_hospitals.select(
        pad_key("facility_id").alias("ccn"),
        strip_ws("facility_name").alias("hospital_name"),
        strip_ws("address").alias("address"),
        strip_ws("city").alias("city"),
        strip_ws("state").alias("state"),
        strip_ws("zip_code").alias("zip_code"),
        strip_ws("county").alias("county"),
        strip_ws("telephone_number").alias("telephone_number"),
    )


def stg_ed_readings(bronze_readings: DataFrame) -> DataFrame:
    """One row per Bronze reading: typed dates and flag, a value for every available numeric score.

    ``reported_value`` ignores the minute-only ``score_numeric`` and reads any
    plain decimal score, so volume categories give null.  The sample size is
    rounded half away from zero (``406.5`` gives 407).
    """
    available = F.coalesce(F.lower(F.col("score_available")) == F.lit("true"), F.lit(False))
    return bronze_readings.select(
        pad_key("facility_id").alias("ccn"),
        F.col("measure_id"),
        F.col("measure_name"),
        F.try_to_date(F.col("start_date"), "yyyy-MM-dd").alias("start_date"),
        F.try_to_date(F.col("end_date"), "yyyy-MM-dd").alias("end_date"),
        F.when(available, plain_double("score_raw")).alias("reported_value"),
        F.col("score_raw"),
        available.alias("score_available"),
        rounded_int("sample_size").alias("sample_size"),
        F.col("footnote").alias("footnote_code"),
    )
