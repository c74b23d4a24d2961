"""Contract-driven ingest into Bronze tables.

A contract names a table's raw-to-canonical column renames, declared types,
which column holds the hospital id, and the quality rules of its gate.  The
ingest renames, cleans and casts in one projection, pads the id, runs every
rule in one aggregate, and writes only when the gate passes (or warns and
writes when told not to halt).  Columns a contract does not declare pass
through unchanged; declared columns that are absent are skipped.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlake.functions.dates import iso_text
from wardlake.functions.numbers import integer_text, plain_double
from wardlake.functions.text import empty_to_null, pad_key, strip_ws
from wardlake.operators import quality as q

DOMAIN_SCORES = ("clinical_outcomes_score", "safety_score", "person_community_score", "efficiency_score")
TOTAL_SCORE = "total_performance_score"


@dataclass(frozen=True)
class TableContract:
    """How one source table lands in Bronze."""

    table_name: str
    column_map: Mapping[str, str] = field(default_factory=dict)
    schema: Mapping[str, str] = field(default_factory=dict)
    id_column: str | None = "facility_id"
    empty_as_null: tuple[str, ...] = ()
    key: tuple[str, ...] = ()
    not_null: tuple[str, ...] = ()
    ranges: tuple[tuple[str, float | None, float | None], ...] = ()
    min_rows: int = 0

    def with_min_rows(self, min_rows: int) -> "TableContract":
        return TableContract(
            self.table_name,
            self.column_map,
            self.schema,
            self.id_column,
            self.empty_as_null,
            self.key,
            self.not_null,
            self.ranges,
            min_rows,
        )

    def rules(self) -> list[q.Rule]:
        out: list[q.Rule] = []
        if self.key:
            out.append(q.Unique.on(*self.key))
        if self.not_null:
            out.append(q.NotNull.on(*self.not_null))
        out.append(q.RowCountMin.of(self.min_rows))
        out.extend(q.Range.of(c, lo, hi) for c, lo, hi in self.ranges)
        return out


def _cast(c: Column, type_name: str) -> Column:
    if type_name == "string":
        return strip_ws(c)
    if type_name == "int":
        return integer_text(c, "bigint")
    if type_name == "float":
        return plain_double(c)
    return c


def clean(df: DataFrame, contract: TableContract) -> DataFrame:
    """Rename, strip declared text, cast declared numbers (junk becomes null), pad the id."""
    renamed = df.withColumnsRenamed({k: v for k, v in contract.column_map.items() if k in df.columns})
    cols = []
    for name in renamed.columns:
        c = F.col(name)
        type_name = contract.schema.get(name)
        if type_name is not None:
            c = _cast(c, type_name)
        if name in contract.empty_as_null:
            c = empty_to_null(c)
        if name == contract.id_column:
            c = pad_key(c)
        cols.append(c.alias(name))
    return renamed.select(*cols)


PERFORMANCE_SCORES = TableContract(
    table_name="performance_scores",
    column_map={
        "city_town": "city",
        "county_parish": "county",
        "weighted_normalized_clinical_outcomes_domain_score": "clinical_outcomes_score",
        "weighted_safety_domain_score": "safety_score",
        "weighted_person_and_community_engagement_domain_score": "person_community_score",
        "weighted_efficiency_and_cost_reduction_domain_score": "efficiency_score",
    },
    schema={
        "fiscal_year": "int",
        "facility_id": "string",
        "facility_name": "string",
        "city": "string",
        "state": "string",
        "zip_code": "string",
        "county": "string",
        **{c: "float" for c in DOMAIN_SCORES},
        TOTAL_SCORE: "float",
    },
    key=("facility_id", "fiscal_year"),
    not_null=("facility_id", "fiscal_year", TOTAL_SCORE),
    ranges=tuple((c, 0.0, None) for c in DOMAIN_SCORES) + ((TOTAL_SCORE, 0.0, 100.0),),
    min_rows=2000,
)

HOSPITAL_REFERENCE = TableContract(
    table_name="hospital_reference",
    schema={
        c: "string"
        for c in (
            "facility_id",
            "facility_name",
            "address",
            "city",
            "state",
            "zip_code",
            "county",
            "telephone_number",
        )
    },
    key=("facility_id",),
    not_null=("facility_id", "state"),
    min_rows=3000,
)

ED_MEASURES = TableContract(
    table_name="ed_measures",
    schema={
        c: "string"
        for c in ("facility_id", "measure_id", "measure_name", "score_raw", "sample_size", "footnote")
    },
    empty_as_null=("measure_id", "measure_name", "score_raw", "sample_size", "footnote"),
    key=("facility_id", "measure_id", "start_date", "end_date"),
    not_null=("facility_id", "measure_id"),
    min_rows=20000,
)

SCORE_COLUMNS = (
    "fiscal_year",
    "facility_id",
    "facility_name",
    "address",
    "city",
    "state",
    "zip_code",
    "county",
    *DOMAIN_SCORES,
    TOTAL_SCORE,
)


def landed_readings_text(standardized: DataFrame) -> DataFrame:
    """Standardized readings as their CSV landing holds them: ISO date text and a text flag."""
    return standardized.select(
        "facility_id",
        "measure_id",
        "measure_name",
        iso_text("start_date").alias("start_date"),
        iso_text("end_date").alias("end_date"),
        "score_numeric",
        "score_raw",
        F.when(F.col("score_available"), F.lit("true")).otherwise(F.lit("false")).alias("score_available"),
        "sample_size",
        "footnote",
    )


def bronze_scores(performance_export: DataFrame) -> DataFrame:
    """The performance export cleaned by its contract (no gate): thirteen typed columns."""
    return clean(performance_export, PERFORMANCE_SCORES).select(*SCORE_COLUMNS)


def bronze_hospitals(standardized_hospitals: DataFrame) -> DataFrame:
    """Standardized hospitals cleaned by their contract (no gate)."""
    return clean(standardized_hospitals, HOSPITAL_REFERENCE)


def bronze_readings(standardized_readings: DataFrame) -> DataFrame:
    """Standardized readings as landed, cleaned by their contract (no gate)."""
    return clean(landed_readings_text(standardized_readings), ED_MEASURES)
