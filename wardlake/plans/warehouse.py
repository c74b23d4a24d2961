"""Star schema and the wide per-hospital mart, for one fiscal year or many at once.

Every model carries a ``report_year`` column, so the mart for a single year
and the mart for the whole reporting calendar are the same plan: blocks never
mix years, because every join and every percent-rank group includes the year.

Scale notes:

* Readings are narrowed to the requested years' reporting windows *before*
  de-duplication.  The window dates are part of the reading key, so the filter
  commutes with the de-duplication and only the wanted years are shuffled.
* The three lookups are fixed-size; they are broadcast after one combined
  row-count check (``checked_lookups``).
* The hospital dimension and the facts stay shuffle joins (hospitals grow with
  the data); the mart's left joins all key on ``(ccn, report_year)`` so the
  aggregated sides arrive already partitioned.
* Percent ranks use per-value counts with range-split running sums, so a
  volume category holding a third of all hospitals is not one task.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlake.functions.keys import surrogate_key
from wardlake.operators.ranks import percent_rank_nulls_last
from wardlake.operators.reshape import pivot_max, unpivot_columns
from wardlake.operators.tiers import attach_tier
from wardlake.plans import bronze, landing, staging
from wardlake.plans.bronze import DOMAIN_SCORES, TOTAL_SCORE
from wardlake.sources.tables import RawTables

YEAR = "report_year"
DEFAULT_FISCAL_YEAR = 2026
DEFAULT_BASE_REVENUE = 10_000_000.0
MAX_LOOKUP_ROWS = 100_000

ED_ANNUAL = "ed_annual"
ED_ROLLING12 = "ed_rolling12"
# Measures reported over a calendar year; the other ED measures cover twelve months from July.
ANNUAL_MEASURES = ("EDV", "OP_22")
ED_MEASURE_IDS = ("EDV", "OP_18a", "OP_18b", "OP_18c", "OP_18d", "OP_22", "OP_23")

# Mart column of each ED measure: (output column, measure id, value column).
ED_PIVOT = {
    "ed_volume_category": ("EDV", "score_raw"),
    "median_arrival_to_departure_minutes": ("OP_18a", "reported_value"),
    "median_time_excl_transfers_minutes": ("OP_18b", "reported_value"),
    "median_time_psych_minutes": ("OP_18c", "reported_value"),
    "ed_boarding_time_minutes": ("OP_18d", "reported_value"),
    "left_without_being_seen_pct": ("OP_22", "reported_value"),
    "head_ct_timely_pct": ("OP_23", "reported_value"),
}
ED_NUMERIC_COLUMNS = tuple(c for c in ED_PIVOT if c != "ed_volume_category")

# Performance domain scores: (score column, measure id, reporting-period domain).
DOMAIN_MEASURES = (
    ("clinical_outcomes_score", "HVBP_CLINICAL", "hvbp_clinical_outcomes"),
    ("safety_score", "HVBP_SAFETY", "hvbp_safety"),
    ("person_community_score", "HVBP_PERSON_COMMUNITY", "hvbp_person_community"),
    ("efficiency_score", "HVBP_EFFICIENCY", "hvbp_efficiency"),
)

HOSPITAL_ATTRIBUTES = ("hospital_name", "city", "state", "zip_code", "county")

MART_COLUMNS = (
    "hospital_key",
    "ccn",
    "hospital_name",
    "address",
    "city",
    "state",
    "zip_code",
    "county",
    "present_in_ed",
    "present_in_hvbp",
    "ed_volume_category",
    *ED_NUMERIC_COLUMNS,
    "fiscal_year",
    TOTAL_SCORE,
    *DOMAIN_SCORES,
    "synthetic_tier_label",
    "estimated_dollar_impact_synthetic",
    "payment_adjustment_factor",
    "boarding_time_percentile_in_state",
    "boarding_time_percentile_in_volume_peer_group",
)


def measure_domain(measure_id: Column) -> Column:
    """Reporting-period domain of an ED measure."""
    return F.when(measure_id.isin(*ANNUAL_MEASURES), F.lit(ED_ANNUAL)).otherwise(F.lit(ED_ROLLING12))


def dim_measure(measure_catalog: DataFrame) -> DataFrame:
    """The measure catalog with an MD5 key per measure id."""
    return measure_catalog.select(surrogate_key("measure_id").alias("measure_key"), *measure_catalog.columns)


def dim_fiscal_period(reporting_periods: DataFrame) -> DataFrame:
    """Reporting periods with an MD5 key on year and domain."""
    return reporting_periods.select(
        surrogate_key("fiscal_year", "domain").alias("fiscal_period_key"),
        F.col("fiscal_year").cast("int").alias("fiscal_year"),
        "domain",
        F.col("performance_start").cast("date").alias("performance_start"),
        F.col("performance_end").cast("date").alias("performance_end"),
        F.col("lag_years").cast("int").alias("lag_years"),
        "lag_note",
    )


def calendar_years(reporting_periods: DataFrame) -> list[int]:
    """Distinct fiscal years of the reporting calendar."""
    return sorted(r[0] for r in reporting_periods.select("fiscal_year").distinct().collect())


def ed_windows(reporting_periods: DataFrame, years: Sequence[int] | None) -> DataFrame:
    """The ED reporting windows of ``years`` (all years when None) with their period keys."""
    periods = dim_fiscal_period(reporting_periods).where(F.col("domain").isin(ED_ANNUAL, ED_ROLLING12))
    if years is not None:
        periods = periods.where(F.col("fiscal_year").isin(*years))
    return periods.select(
        F.col("fiscal_year").alias(YEAR),
        F.col("domain").alias("_domain"),
        F.col("performance_start").alias("_start"),
        F.col("performance_end").alias("_end"),
        F.col("fiscal_period_key").alias("period_key"),
    )


def checked_lookups(raw: RawTables) -> RawTables:
    """The raw tables with the three lookups marked for broadcast after one size check.

    All three row counts come from a single small job; a lookup over
    ``MAX_LOOKUP_ROWS`` is left unmarked and joined with a shuffle instead.
    """
    lookups = {
        "measure_catalog": raw.measure_catalog,
        "reporting_periods": raw.reporting_periods,
        "payment_tiers": raw.payment_tiers,
    }
    tagged = None
    for name, df in lookups.items():
        part = df.limit(MAX_LOOKUP_ROWS + 1).select(F.lit(name).alias("lookup"))
        tagged = part if tagged is None else tagged.unionByName(part)
    sizes = {r["lookup"]: r["n"] for r in tagged.groupBy("lookup").agg(F.count(F.lit(1)).alias("n")).collect()}
    marked = {
        name: (F.broadcast(df) if sizes.get(name, 0) <= MAX_LOOKUP_ROWS else df) for name, df in lookups.items()
    }
    return RawTables(care_export=raw.care_export, performance_export=raw.performance_export, **marked)


def _window_filter(windows: DataFrame) -> Column:
    """A predicate on raw reading rows keeping those whose dates match one of ``windows``.

    The window list is a handful of rows of a fixed lookup.  A date has one
    spelling in the export, so the text itself is compared, which lets Parquet
    skip row groups of other windows.
    """
    pairs = {(r["_start"], r["_end"]) for r in windows.select("_start", "_end").where("_start is not null and _end is not null").collect()}
    cond = F.lit(False)
    for start, end in sorted(pairs):
        cond = cond | ((F.col("start_date") == f"{start:%m/%d/%Y}") & (F.col("end_date") == f"{end:%m/%d/%Y}"))
    return cond


@dataclass(frozen=True)
class Staged:
    """Staging views plus the three lookups."""

    scores: DataFrame
    hospitals: DataFrame
    readings: DataFrame
    measure_catalog: DataFrame
    reporting_periods: DataFrame
    payment_tiers: DataFrame


def stage(raw: RawTables, reading_filter: Column | None = None) -> Staged:
    """Landing, standardization, Bronze cleaning and staging as one lazy plan.

    ``reading_filter`` narrows raw ED readings before de-duplication; it must
    only reference reading-key columns so that it commutes with it.
    """
    std_hospitals = landing.standardize_hospitals(landing.landing_hospitals(raw.care_export))
    landed = landing.landing_readings(raw.care_export)
    if reading_filter is not None:
        landed = landed.where(reading_filter)
    return Staged(
        scores=staging.stg_scores(bronze.bronze_scores(raw.performance_export)),
        hospitals=staging.stg_hospital_attributes(bronze.bronze_hospitals(std_hospitals)),
        readings=staged_readings(landed),
        measure_catalog=raw.measure_catalog,
        reporting_periods=raw.reporting_periods,
        payment_tiers=raw.payment_tiers,
    )


def stage_for_years(raw: RawTables, years: Sequence[int] | None) -> Staged:
    """Staging with ED readings narrowed to the reporting windows of ``years``."""
    return stage(raw, window_filter(raw.reporting_periods, years))


def window_filter(reporting_periods: DataFrame, years: Sequence[int] | None) -> Column:
    """Predicate keeping raw reading rows dated in one of the ED windows of ``years``."""
    return _window_filter(ed_windows(reporting_periods, years))


def _explode_years(df: DataFrame, years: Sequence[int]) -> DataFrame:
    return df.withColumn(YEAR, F.explode(F.array(*[F.lit(int(y)) for y in years])))


def hospital_dimension(s: Staged, years: Sequence[int]) -> DataFrame:
    """One row per ccn in the ED attributes or the year's scores, per report year.

    Attributes prefer the ED side when it has the hospital and a non-null
    value; the address is ED-only.  ``hospital_key`` is the MD5 of the ccn.
    """
    e = _explode_years(
        s.hospitals.select("ccn", "address", *[F.col(c).alias(f"_e_{c}") for c in HOSPITAL_ATTRIBUTES]),
        years,
    ).withColumn("_in_e", F.lit(True))
    h = (
        s.scores.where(F.col("fiscal_year").isin(*[int(y) for y in years]))
        .select(
            "ccn",
            F.col("fiscal_year").alias(YEAR),
            *[F.col(c).alias(f"_h_{c}") for c in HOSPITAL_ATTRIBUTES],
        )
        .withColumn("_in_h", F.lit(True))
    )
    both = e.join(h, ["ccn", YEAR], "full_outer")
    return both.select(
        surrogate_key("ccn").alias("hospital_key"),
        "ccn",
        F.coalesce(F.col("_e_hospital_name"), F.col("_h_hospital_name")).alias("hospital_name"),
        "address",
        *[F.coalesce(F.col(f"_e_{c}"), F.col(f"_h_{c}")).alias(c) for c in ("city", "state", "zip_code", "county")],
        F.col("_in_h").isNotNull().alias("present_in_hvbp"),
        F.col("_in_e").isNotNull().alias("present_in_ed"),
        YEAR,
    )


def readings_in_windows(s: Staged, years: Sequence[int] | None) -> DataFrame:
    """Staged readings whose dates equal a reporting window of their measure's domain.

    Adds ``report_year`` (the window's fiscal year) and ``period_key``.
    Readings matching no window are dropped.
    """
    return windowed_readings(s.readings, s.reporting_periods, years)


def staged_readings(landed: DataFrame) -> DataFrame:
    """Landed ED reading rows through standardization, Bronze cleaning and staging."""
    return staging.stg_ed_readings(bronze.bronze_readings(landing.standardize_readings(landed)))


def windowed_readings(readings: DataFrame, reporting_periods: DataFrame, years: Sequence[int] | None) -> DataFrame:
    """Staged readings matched to the reporting window (and fiscal year) of their measure."""
    windows = ed_windows(reporting_periods, years)
    r = readings.withColumn("_domain", measure_domain(F.col("measure_id")))
    cond = (
        (r["_domain"] == windows["_domain"])
        & (r["start_date"] == windows["_start"])
        & (r["end_date"] == windows["_end"])
    )
    return r.join(windows, cond).drop(windows["_domain"]).drop("_start", "_end")


def ed_summary(readings_y: DataFrame) -> DataFrame:
    """One row per (ccn, year) with a reading: volume category and six measure values.

    Each column is the greatest value of that measure; the volume category is
    the greatest raw text, availability not consulted.
    """
    return pivot_max(readings_y, ["ccn", YEAR], "measure_id", ED_PIVOT)


def fact_ed_measure(s: Staged, readings_y: DataFrame) -> DataFrame:
    """Readings keyed to hospital, measure and period (measures must be catalogued).

    Every reading's ccn is in the hospital dimension by construction (the
    dimension holds every ED hospital), so its key is computed directly.
    """
    measures = dim_measure(s.measure_catalog).select("measure_key", "measure_id")
    return readings_y.join(measures, "measure_id").select(
        surrogate_key("ccn").alias("hospital_key"),
        "measure_key",
        "period_key",
        "reported_value",
        "score_raw",
        "sample_size",
        "footnote_code",
        "ccn",
        "measure_id",
        YEAR,
    )


def scores_for_years(s: Staged, years: Sequence[int]) -> DataFrame:
    return s.scores.where(F.col("fiscal_year").isin(*[int(y) for y in years])).withColumn(
        YEAR, F.col("fiscal_year")
    )


def fact_domain_score(s: Staged, years: Sequence[int]) -> DataFrame:
    """Four domain-score rows per hospital and year (nulls kept), keyed to measure and period."""
    long = unpivot_columns(
        scores_for_years(s, years),
        ["ccn", "fiscal_year", YEAR],
        [(col, {"measure_id": mid, "domain": dom}) for col, mid, dom in DOMAIN_MEASURES],
        "domain_score",
    )
    measures = dim_measure(s.measure_catalog).select("measure_key", "measure_id")
    periods = dim_fiscal_period(s.reporting_periods).select("fiscal_period_key", "fiscal_year", "domain")
    return (
        long.join(measures, "measure_id")
        .join(periods, ["fiscal_year", "domain"])
        .select(
            surrogate_key("ccn").alias("hospital_key"),
            "measure_key",
            "fiscal_period_key",
            "fiscal_year",
            "domain",
            "domain_score",
            "ccn",
            "measure_id",
            YEAR,
        )
    )


def fact_performance(s: Staged, years: Sequence[int], base: float = DEFAULT_BASE_REVENUE) -> DataFrame:
    """Total score per hospital and year with its synthetic tier and a labelled synthetic impact."""
    tiered = attach_tier(scores_for_years(s, years), TOTAL_SCORE, s.payment_tiers)
    return tiered.select(
        surrogate_key("ccn").alias("hospital_key"),
        "fiscal_year",
        TOTAL_SCORE,
        F.col("tier_label").alias("synthetic_tier_label"),
        F.col("adjustment_rate").alias("synthetic_adjustment_rate"),
        (F.col("adjustment_rate") * F.lit(float(base))).alias("estimated_dollar_impact_synthetic"),
        F.lit(None).cast("double").alias("payment_adjustment_factor"),
        "ccn",
        YEAR,
    )


@dataclass(frozen=True)
class Warehouse:
    """The models of one build."""

    staged: Staged
    years: tuple[int, ...]
    dim_hospital: DataFrame
    readings: DataFrame
    ed_summary: DataFrame
    fact_ed_measure: DataFrame
    fact_domain_score: DataFrame
    fact_performance: DataFrame


def build(raw: RawTables, years: Sequence[int], base: float = DEFAULT_BASE_REVENUE) -> Warehouse:
    """Stage the raw tables and define the dimensions and facts for ``years`` (lazily)."""
    return build_staged(stage_for_years(checked_lookups(raw), years), years, base)


def build_staged(s: Staged, years: Sequence[int], base: float = DEFAULT_BASE_REVENUE) -> Warehouse:
    """Define the dimensions and facts for ``years`` over staged tables."""
    years = tuple(int(y) for y in years)
    readings_y = readings_in_windows(s, years)
    return Warehouse(
        staged=s,
        years=years,
        dim_hospital=hospital_dimension(s, years),
        readings=readings_y,
        ed_summary=ed_summary(readings_y),
        fact_ed_measure=fact_ed_measure(s, readings_y),
        fact_domain_score=fact_domain_score(s, years),
        fact_performance=fact_performance(s, years, base),
    )


# Name of the wide per-hospital table among stored tables.
MART = "ed_vs_performance_mart"
RANK_COLUMNS = ("boarding_time_percentile_in_state", "boarding_time_percentile_in_volume_peer_group")


def mart(w: Warehouse, ranks: bool = True) -> DataFrame:
    """The wide per-hospital table, one row per dimension row and year; nobody is lost.

    Left joins attach the ED pivot, the performance fact and the domain-score
    pivot; then boarding time is percent-ranked within state and within
    volume category (nulls last, null groups kept) for each year.  With
    ``ranks=False`` the two percentile columns are null and their joins are
    skipped (Spark cannot prune a left join by itself), for queries that do
    not read them.
    """
    domains = pivot_max(
        w.fact_domain_score,
        ["ccn", YEAR],
        "domain",
        {col: (dom, "domain_score") for col, _, dom in DOMAIN_MEASURES},
    )
    perf = w.fact_performance.drop("hospital_key")
    joined = (
        w.dim_hospital.join(w.ed_summary, ["ccn", YEAR], "left")
        .join(perf, ["ccn", YEAR], "left")
        .join(domains, ["ccn", YEAR], "left")
    )
    if not ranks:
        return joined.select(
            *[F.lit(None).cast("double").alias(c) if c in RANK_COLUMNS else F.col(c) for c in MART_COLUMNS], YEAR
        )
    # The joined rows feed the row side and both rank computations; a reliable
    # checkpoint (in the shared checkpoint folder) computes them once and cuts
    # the lineage back to the raw exports.
    joined = joined.checkpoint(eager=True)
    ranked = percent_rank_nulls_last(
        joined, "ed_boarding_time_minutes", [YEAR, "state"], "boarding_time_percentile_in_state"
    )
    ranked = percent_rank_nulls_last(
        ranked,
        "ed_boarding_time_minutes",
        [YEAR, "ed_volume_category"],
        "boarding_time_percentile_in_volume_peer_group",
        source=joined,
    )
    return ranked.select(*MART_COLUMNS, YEAR)


def build_mart(
    raw: RawTables, fy: int = DEFAULT_FISCAL_YEAR, base: float = DEFAULT_BASE_REVENUE, ranks: bool = True
) -> DataFrame:
    """The mart for one fiscal year, with its 28 columns."""
    return mart(build(raw, [fy], base), ranks).drop(YEAR)


def build_mart_all_years(raw: RawTables, base: float = DEFAULT_BASE_REVENUE) -> DataFrame:
    """One mart block per fiscal year of the reporting calendar, tagged with ``report_year``."""
    return mart(build(raw, calendar_years(raw.reporting_periods), base))
