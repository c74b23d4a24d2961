"""From the raw quality export to landed and standardized emergency-department extracts.

The raw export mixes ten conditions; the emergency-department slice is split
into a hospital reference (one row per id) and measure readings, landed as
text, then standardized: ids padded, dates parsed, availability flagged and
minute scores extracted.  Each extract is checked before it is written, and a
failed check writes nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlake.functions.dates import parse_us_date
from wardlake.functions.numbers import plain_double
from wardlake.functions.scores import score_available
from wardlake.functions.text import fit_zip, pad_key, strip_ws
from wardlake.operators.dedupe import keep_smallest_per_key
from wardlake.sources.tables import CARE_EXPORT_COLUMNS

ED_CONDITION = "Emergency Department"

HOSPITAL_COLUMNS = (
    "facility_id",
    "facility_name",
    "address",
    "city_town",
    "state",
    "zip_code",
    "county_parish",
    "telephone_number",
)
READING_COLUMNS = (
    "facility_id",
    "condition",
    "measure_id",
    "measure_name",
    "score",
    "sample",
    "footnote",
    "start_date",
    "end_date",
)
READING_KEY = ("facility_id", "measure_id", "start_date", "end_date")
# Readings of one measure over time: few for each hospital, and so alike that they are small when shuffled together.
# By the padded id, so that what is counted per hospital and measure later needs no other shuffle.
READING_SERIES = ("ccn", "measure_id")

# Measures whose score is a number of minutes.
MINUTE_MEASURES = ("OP_18a", "OP_18b", "OP_18c", "OP_18d")
UNKNOWN = "UNKNOWN"


class ExtractCheckError(RuntimeError):
    """An extract failed its landing checks; nothing was written."""


def check_extract(df: DataFrame, name: str, not_null: Sequence[str], unique_on: Sequence[str] = ()) -> None:
    """Fail on an empty extract, a null in ``not_null`` or a repeated ``unique_on`` key.

    All three are counted in one aggregate (one pass over the extract).
    """
    any_null = F.lit(False)
    for c in not_null:
        any_null = any_null | F.col(c).isNull()
    aggs = [F.count(F.lit(1)).alias("rows"), F.count_if(any_null).alias("nulls")]
    if unique_on:
        aggs.append(F.count_distinct(F.struct(*unique_on)).alias("keys"))
    r = df.agg(*aggs).collect()[0]
    problems = []
    if r["rows"] == 0:
        problems.append("no rows")
    if r["nulls"]:
        problems.append(f"{r['nulls']} rows with a null in {', '.join(not_null)}")
    if unique_on and r["rows"] - r["keys"] > 0:
        problems.append(f"{r['rows'] - r['keys']} surplus rows on {', '.join(unique_on)}")
    if problems:
        raise ExtractCheckError(f"{name}: " + "; ".join(problems))


def ed_rows(care_export: DataFrame) -> DataFrame:
    """Rows whose condition is exactly the emergency-department label (case and spaces count)."""
    return care_export.where(F.col("condition") == F.lit(ED_CONDITION))


def landing_hospitals(care_export: DataFrame) -> DataFrame:
    """One hospital reference row per facility id as written: its smallest ED row by the eight columns."""
    ed = ed_rows(care_export).select(*HOSPITAL_COLUMNS)
    return keep_smallest_per_key(ed, ["facility_id"], HOSPITAL_COLUMNS)


def landing_readings(care_export: DataFrame) -> DataFrame:
    """Every ED reading row, unchanged; repeats stay."""
    return ed_rows(care_export).select(*READING_COLUMNS)


def standardize_hospitals(landed: DataFrame) -> DataFrame:
    """Padded id, trimmed name, upper-case state, 5-character ZIP, filled county and phone."""
    return landed.select(
        pad_key("facility_id").alias("facility_id"),
        strip_ws("facility_name").alias("facility_name"),
        F.col("address"),
        F.col("city_town").alias("city"),
        F.upper(strip_ws("state")).alias("state"),
        fit_zip("zip_code").alias("zip_code"),
        F.coalesce(F.col("county_parish"), F.lit(UNKNOWN)).alias("county"),
        F.coalesce(F.col("telephone_number"), F.lit(UNKNOWN)).alias("telephone_number"),
    )


def _standard_reading_columns(df: DataFrame, numeric: F.Column) -> list:
    return [
        F.col("measure_id"),
        F.col("measure_name"),
        parse_us_date("start_date").alias("start_date"),
        parse_us_date("end_date").alias("end_date"),
        numeric.alias("score_numeric"),
        F.col("score").alias("score_raw"),
        score_available("score").alias("score_available"),
        F.col("sample").alias("sample_size"),
        F.col("footnote"),
    ]


def _one_per_reading_key(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The smallest row of each reading key as written, with its padded id as ``ccn``."""
    padded = rows.select(*columns, pad_key("facility_id").alias("ccn"))
    return keep_smallest_per_key(padded, ["ccn", *READING_KEY], columns, deal_by=READING_SERIES)


def standardize_readings(landed: DataFrame) -> DataFrame:
    """One row per reading key as written (smallest row survives), padded id, parsed dates.

    ``score_numeric`` is set for the minute measures only, when the score is
    available and a plain decimal number.
    """
    kept = _one_per_reading_key(landed, READING_COLUMNS)
    numeric = F.when(
        F.col("measure_id").isin(*MINUTE_MEASURES) & score_available("score"), plain_double("score")
    )
    return kept.select(F.col("ccn").alias("facility_id"), *_standard_reading_columns(kept, numeric))


def standardize_all_readings(care_export: DataFrame) -> DataFrame:
    """The whole multi-condition export standardized: one row per reading key, every measure numeric."""
    kept = _one_per_reading_key(care_export, CARE_EXPORT_COLUMNS)
    numeric = F.when(score_available("score"), plain_double("score"))
    cols = _standard_reading_columns(kept, numeric)
    return kept.select(
        F.col("ccn").alias("facility_id"),
        strip_ws("condition").alias("condition"),
        *cols,
    )


STANDARD_READING_KEY = ("facility_id", "measure_id", "start_date", "end_date")
