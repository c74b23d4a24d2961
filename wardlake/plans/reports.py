"""Reports over the mart and over the full reporting history.

Medians are exact interpolated medians from per-value counts (no group is
sorted in a single task); approximate variants use Spark's quantile sketch and
HyperLogLog for inputs too large for exact answers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardlake.operators.ranks import exact_quantiles
from wardlake.operators.tiers import attach_tier
from wardlake.operators.topk import top_k_per_group
from wardlake.plans import models
from wardlake.plans import warehouse as wh
from wardlake.plans.landing import standardize_all_readings
from wardlake.sources.tables import CARE_EXPORT, RawTables, read_table

BOARDING = "ed_boarding_time_minutes"
TPS = "total_performance_score"
APPROX_ACCURACY = 10_000
# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01


def _median(df: DataFrame, value: str, groups: list[str], out: str) -> DataFrame:
    return exact_quantiles(df, value, [0.5], groups).select(*groups, F.col("q0").alias(out))


def _join_groups(left: DataFrame, right: DataFrame, groups: list[str]) -> DataFrame:
    """Left join on group columns where null equals null."""
    r = right.select(*[F.col(g).alias(f"_r_{g}") for g in groups], *[c for c in right.columns if c not in groups])
    cond = F.lit(True)
    for g in groups:
        cond = cond & F.col(g).eqNullSafe(F.col(f"_r_{g}"))
    return left.join(r, cond, "left").drop(*[f"_r_{g}" for g in groups])


def state_summary(mart: DataFrame) -> DataFrame:
    """Per state (null is a group): hospitals, boarding count, mean and median, mean score."""
    agg = mart.groupBy("state").agg(
        F.count(F.lit(1)).alias("n_hospitals"),
        F.count(BOARDING).alias("n_with_boarding"),
        F.avg(BOARDING).alias("mean_boarding"),
        F.avg(TPS).alias("mean_tps"),
    )
    med = _median(mart, BOARDING, ["state"], "median_boarding")
    return _join_groups(agg, med, ["state"]).select(
        "state", "n_hospitals", "n_with_boarding", "mean_boarding", "median_boarding", "mean_tps"
    )


def volume_summary(mart: DataFrame) -> DataFrame:
    """Per volume category (null and 'Not Available' are groups): counts, median boarding, means."""
    g = "ed_volume_category"
    agg = mart.groupBy(g).agg(
        F.count(F.lit(1)).alias("n_hospitals"),
        F.count(BOARDING).alias("n_with_boarding"),
        F.avg("median_arrival_to_departure_minutes").alias("mean_arrival_to_departure"),
        F.avg(TPS).alias("mean_tps"),
    )
    med = _median(mart, BOARDING, [g], "median_boarding")
    return _join_groups(agg, med, [g]).select(
        g, "n_hospitals", "n_with_boarding", "median_boarding", "mean_arrival_to_departure", "mean_tps"
    )


def slowest_by_state(mart: DataFrame, k: int = 5) -> DataFrame:
    """Per state, the k longest boarding times (ties by ccn) with their rank."""
    rows = mart.where(F.col("state").isNotNull() & F.col(BOARDING).isNotNull())
    top = top_k_per_group(rows, ["state"], [F.col(BOARDING).desc(), F.col("ccn").asc()], k)
    return top.select("state", F.col("rank").cast("int"), "ccn", "hospital_name", BOARDING)


def impact_by_state(mart: DataFrame) -> DataFrame:
    """Per state: hospitals, tiered hospitals, total and negative synthetic impact."""
    impact = F.col("estimated_dollar_impact_synthetic")
    return mart.groupBy("state").agg(
        F.count(F.lit(1)).alias("n_hospitals"),
        F.count("synthetic_tier_label").alias("n_tiered"),
        F.sum(impact).alias("total_impact_synthetic"),
        F.count_if(impact < 0).alias("n_negative"),
    )


def volume_mix(mart: DataFrame) -> DataFrame:
    """Share of each volume category within each state (nulls are values)."""
    pairs = mart.groupBy("state", "ed_volume_category").agg(F.count(F.lit(1)).alias("n_hospitals"))
    per_state = Window.partitionBy("state")
    return pairs.withColumn("share", F.col("n_hospitals") / F.sum("n_hospitals").over(per_state))


def approx_state_median(mart: DataFrame) -> DataFrame:
    """Per state with a boarding time: exact count and an approximate median from the data."""
    rows = mart.where(F.col(BOARDING).isNotNull())
    return rows.groupBy("state").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(BOARDING, 0.5, APPROX_ACCURACY).cast("double").alias("approx_median"),
    )


def year_over_year(scores: DataFrame) -> DataFrame:
    """Each hospital's score per year with the previous reported year's score and the change."""
    w = Window.partitionBy("ccn").orderBy("fiscal_year")
    prev_year = F.lag("fiscal_year").over(w)
    prev_score = F.lag(TPS).over(w)
    return scores.select(
        "ccn",
        "fiscal_year",
        TPS,
        prev_year.alias("prev_fiscal_year"),
        prev_score.alias("prev_score"),
    ).withColumn("change", F.col(TPS) - F.col("prev_score"))


def tiers_by_year(scores: DataFrame, tiers: DataFrame, years: list[int] | None = None) -> DataFrame:
    rows = scores if years is None else scores.where(F.col("fiscal_year").isin(*years))
    return attach_tier(rows, TPS, tiers, ("tier_label", "adjustment_rate"))


def tier_changes_between(scores: DataFrame, tiers: DataFrame, fy: int, fy_prev: int) -> DataFrame:
    """Hospitals with scores in both years whose tier label differs (null differs from a label)."""
    t = tiers_by_year(scores, tiers, [fy, fy_prev])
    cur = t.where(F.col("fiscal_year") == fy).select("ccn", F.col("tier_label").alias("tier"), F.col(TPS).alias("score"))
    prev = t.where(F.col("fiscal_year") == fy_prev).select(
        "ccn", F.col("tier_label").alias("prev_tier"), F.col(TPS).alias("prev_score")
    )
    both = prev.join(cur, "ccn")
    return both.where(~F.col("prev_tier").eqNullSafe(F.col("tier"))).select(
        "ccn", "prev_tier", "tier", "prev_score", "score"
    )


def tier_counts(scores: DataFrame, tiers: DataFrame, base: float) -> DataFrame:
    """Hospitals, mean score and total synthetic impact per fiscal year and tier."""
    t = tiers_by_year(scores, tiers)
    return t.groupBy("fiscal_year", "tier_label").agg(
        F.count(F.lit(1)).alias("n_hospitals"),
        F.avg(TPS).alias("mean_score"),
        F.sum(F.col("adjustment_rate") * F.lit(float(base))).alias("total_impact_synthetic"),
    )


HISTORY_COLUMNS = ("ccn", "measure_id", "fiscal_year", "reported_value", "score_raw", "score_available", "sample_size")


def measure_history(raw: RawTables) -> DataFrame:
    """Every staged ED reading with the fiscal year whose reporting window it matches."""
    s = wh.stage(raw)
    r = wh.readings_in_windows(s, None)
    return r.select(*[F.col(wh.YEAR).alias("fiscal_year") if c == "fiscal_year" else c for c in HISTORY_COLUMNS])


def boarding_trend(raw: RawTables) -> DataFrame:
    """Median and mean boarding time per state and fiscal year over the whole history."""
    hist = measure_history(raw).where((F.col("measure_id") == "OP_18d") & F.col("reported_value").isNotNull())
    states = wh.stage(raw).hospitals.select("ccn", "state")
    rows = hist.join(states, "ccn", "left")
    agg = rows.groupBy("state", "fiscal_year").agg(
        F.count_distinct("ccn").alias("n_hospitals"), F.avg("reported_value").alias("mean_boarding")
    )
    med = _median(rows, "reported_value", ["state", "fiscal_year"], "median_boarding")
    return _join_groups(agg, med, ["state", "fiscal_year"]).select(
        "state", "fiscal_year", "n_hospitals", "mean_boarding", "median_boarding"
    )


def completeness(history: DataFrame) -> DataFrame:
    """Per hospital and year: measures reported, measures available, and the missing ones."""
    ed = F.col("measure_id").isin(*wh.ED_MEASURE_IDS)
    agg = history.groupBy("ccn", "fiscal_year").agg(
        F.count_distinct(F.when(ed, F.col("measure_id"))).cast("int").alias("n_reported"),
        F.count_distinct(F.when(ed & F.col("score_available"), F.col("measure_id"))).cast("int").alias("n_available"),
        F.collect_set(F.when(F.col("score_available"), F.col("measure_id"))).alias("_available"),
    )
    all_measures = F.array(*[F.lit(m) for m in wh.ED_MEASURE_IDS])
    return agg.select(
        "ccn",
        "fiscal_year",
        "n_reported",
        "n_available",
        F.array_sort(F.array_except(all_measures, F.col("_available"))).alias("missing"),
    )


def availability(readings: DataFrame) -> DataFrame:
    """Per condition, measure and end year: readings, hospitals, available readings and share."""
    return (
        readings.withColumn("end_year", F.year("end_date"))
        .groupBy("condition", "measure_id", "end_year")
        .agg(
            F.count(F.lit(1)).alias("n_readings"),
            F.count_distinct("facility_id").alias("n_hospitals"),
            F.count_if(F.col("score_available")).alias("n_available"),
        )
        .withColumn("share_available", F.col("n_available") / F.col("n_readings"))
    )


def footnote_codes(readings: DataFrame) -> DataFrame:
    """Readings per measure and footnote code; each comma-separated digit-only piece is a code."""
    pieces = F.transform(F.split(F.col("footnote"), ","), lambda p: F.btrim(p, F.lit(" \t\n\r\x0b\x0c")))
    codes = F.array_distinct(F.filter(pieces, lambda p: p.rlike("^[0-9]+$")))
    return (
        readings.where(F.col("footnote").isNotNull())
        .select("measure_id", F.explode(codes).alias("code"))
        .groupBy("measure_id", "code")
        .agg(F.count(F.lit(1)).alias("n_readings"))
    )


def hospitals_per_condition(care_export: DataFrame) -> DataFrame:
    """Exact rows and approximate distinct hospitals per condition as written."""
    return care_export.groupBy("condition").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.approx_count_distinct("facility_id", DISTINCT_RSD).alias("_approx"),
    ).select("condition", "n_rows", F.least(F.col("_approx"), F.col("n_rows")).alias("approx_hospitals"))


# Jobs -----------------------------------------------------------------------


def state_ed_summary(spark: SparkSession, root: str, fy: int = models.FY) -> DataFrame:
    """Boarding time and score summarized per state for one fiscal year."""
    return state_summary(models.mart(spark, root, fy, ranks=False))


def volume_group_summary(spark: SparkSession, root: str, fy: int = models.FY) -> DataFrame:
    """Boarding, door-to-departure and score summarized per ED volume category."""
    return volume_summary(models.mart(spark, root, fy, ranks=False))


def slowest_boarding_by_state(spark: SparkSession, root: str, fy: int = models.FY, k: int = 5) -> DataFrame:
    """The k hospitals with the longest boarding time in each state."""
    return slowest_by_state(models.mart(spark, root, fy, ranks=False), k)


def dollar_impact_by_state(spark: SparkSession, root: str, fy: int = models.FY) -> DataFrame:
    """Labelled synthetic dollar impact of payment tiers per state."""
    return impact_by_state(models.mart(spark, root, fy, ranks=False))


def volume_mix_by_state(spark: SparkSession, root: str, fy: int = models.FY) -> DataFrame:
    """Distribution of ED volume categories within each state."""
    return volume_mix(models.mart(spark, root, fy, ranks=False))


def approx_state_boarding_median(spark: SparkSession, root: str, fy: int = models.FY) -> DataFrame:
    """Approximate median boarding time per state for very large inputs."""
    return approx_state_median(models.mart(spark, root, fy, ranks=False))


def tps_year_over_year(spark: SparkSession, root: str) -> DataFrame:
    """Each hospital's total score across all years with the change from its previous year."""
    return year_over_year(wh.stage(RawTables.load(spark, root)).scores)


def tier_changes(spark: SparkSession, root: str, fy: int = models.FY, fy_prev: int = 2025) -> DataFrame:
    """Hospitals whose synthetic payment tier differs between two fiscal years."""
    raw = RawTables.load(spark, root)
    return tier_changes_between(wh.stage(raw).scores, raw.payment_tiers, fy, fy_prev)


def tier_distribution(spark: SparkSession, root: str, base: float = wh.DEFAULT_BASE_REVENUE) -> DataFrame:
    """Hospitals, mean score and total synthetic impact per fiscal year and tier."""
    raw = RawTables.load(spark, root)
    return tier_counts(wh.stage(raw).scores, raw.payment_tiers, base)


def ed_measure_history(spark: SparkSession, root: str) -> DataFrame:
    """Every hospital's ED measure values by fiscal year across all reporting windows."""
    return measure_history(RawTables.load(spark, root))


def state_boarding_trend(spark: SparkSession, root: str) -> DataFrame:
    """Median and mean boarding time per state and fiscal year across the whole history."""
    return boarding_trend(RawTables.load(spark, root))


def ed_reporting_completeness(spark: SparkSession, root: str) -> DataFrame:
    """Per hospital and year: ED measures reported, available, and missing."""
    return completeness(measure_history(RawTables.load(spark, root)))


def measure_availability(spark: SparkSession, root: str) -> DataFrame:
    """Per condition, measure and window end year: reporting hospitals and available share."""
    return availability(standardize_all_readings(read_table(spark, root, CARE_EXPORT)))


def footnote_code_counts(spark: SparkSession, root: str) -> DataFrame:
    """Readings per measure and footnote code across the whole export."""
    return footnote_codes(standardize_all_readings(read_table(spark, root, CARE_EXPORT)))


def approx_hospitals_per_condition(spark: SparkSession, root: str) -> DataFrame:
    """Exact rows and approximately distinct hospitals per condition."""
    return hospitals_per_condition(read_table(spark, root, CARE_EXPORT))


def measure_trend(history: DataFrame, scores: DataFrame, catalog: DataFrame) -> DataFrame:
    """Each reading beside the last earlier one that has a value, and the score's change over the same years."""
    before = Window.partitionBy("ccn", "measure_id").orderBy("fiscal_year").rowsBetween(Window.unboundedPreceding, -1)
    valued = F.when(F.col("reported_value").isNotNull(), F.struct(F.col("fiscal_year").alias("year"), F.col("reported_value").alias("value")))
    rows = history.select("ccn", "measure_id", "fiscal_year", "reported_value", F.last(valued, ignorenulls=True).over(before).alias("prev"))
    totals = scores.groupBy("ccn", "fiscal_year").agg(F.max(TPS).alias("score"))
    now = totals.withColumnRenamed("score", "score_now")
    then = totals.select("ccn", F.col("fiscal_year").alias("prev_fiscal_year"), F.col("score").alias("score_then"))
    directions = catalog.select("measure_id", "direction")
    rows = rows.withColumn("prev_fiscal_year", F.col("prev.year")).join(now, ["ccn", "fiscal_year"], "left").join(then, ["ccn", "prev_fiscal_year"], "left")
    change, score_change = F.col("reported_value") - F.col("prev.value"), F.col("score_now") - F.col("score_then")
    better = F.when(F.col("direction") == "higher_is_better", F.signum(change)).when(F.col("direction") == "lower_is_better", -F.signum(change))
    return rows.join(directions, "measure_id", "left").select(
        "ccn",
        "measure_id",
        "fiscal_year",
        "reported_value",
        "prev_fiscal_year",
        F.col("prev.value").alias("prev_value"),
        change.alias("change"),
        score_change.alias("score_change"),
        (better * F.signum(score_change) > 0).alias("moved_with_score"),
    )


def measure_trend_by_hospital(spark: SparkSession, root: str) -> DataFrame:
    """Change of every ED measure per hospital since its last reported value, beside the change of its score."""
    raw = RawTables.load(spark, root)
    return measure_trend(measure_history(raw), wh.stage(raw).scores, raw.measure_catalog)
