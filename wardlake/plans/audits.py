"""Data-quality audits of the exports and the warehouse models.

All checks are aggregates or anti joins evaluated by Spark; each model's
checks share one pass where they can.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlake.operators import quality as q
from wardlake.plans import models
from wardlake.plans import warehouse as wh
from wardlake.plans.bronze import PERFORMANCE_SCORES, clean
from wardlake.plans.landing import ed_rows
from wardlake.sources.tables import CARE_EXPORT, CARE_EXPORT_COLUMNS, PERFORMANCE_EXPORT, RawTables, read_table

# Accepted values declared for the measure dimension and the readings staging view.
MEASURE_SOURCES = ("hvbp", "ed_throughput")
MEASURE_DIRECTIONS = ("higher_is_better", "lower_is_better", "not_applicable")

def _union(parts: Sequence[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def length_check(dim: DataFrame, width: int = 6) -> DataFrame:
    """Dimension rows whose ccn is not exactly ``width`` characters (a null length passes)."""
    n = F.length("ccn")
    return dim.where(F.coalesce(n != width, F.lit(False))).select("ccn", n.cast("int").alias("length"))


RELATIONSHIPS = (
    ("fact_ed_measure", "hospital_key", "dim_hospital", "hospital_key"),
    ("fact_ed_measure", "measure_key", "dim_measure", "measure_key"),
    ("fact_ed_measure", "period_key", "dim_fiscal_period", "fiscal_period_key"),
    ("fact_domain_score", "hospital_key", "dim_hospital", "hospital_key"),
    ("fact_performance", "hospital_key", "dim_hospital", "hospital_key"),
)


def _models(w: wh.Warehouse) -> dict[str, DataFrame]:
    s = w.staged
    return {
        "dim_hospital": w.dim_hospital.drop(wh.YEAR),
        "dim_measure": wh.dim_measure(s.measure_catalog),
        "dim_fiscal_period": wh.dim_fiscal_period(s.reporting_periods),
        "fact_ed_measure": w.fact_ed_measure,
        "fact_domain_score": w.fact_domain_score,
        "fact_performance": w.fact_performance,
    }


def relationship_counts(m: Mapping[str, DataFrame]) -> DataFrame:
    """Orphaned non-null fact keys per declared relationship between the models of one warehouse."""
    parts = []
    for child, col, parent, pcol in RELATIONSHIPS:
        n = q.orphans(m[child], col, m[parent], pcol).agg(F.count(F.lit(1)).alias("orphans"))
        parts.append(
            n.select(
                F.lit(child).alias("child"),
                F.lit(col).alias("column"),
                "orphans",
                (F.col("orphans") == 0).alias("passed"),
            )
        )
    return _union(parts)


def accepted_values(dim_measure: DataFrame, readings: DataFrame) -> DataFrame:
    """Distinct values outside each accepted list, with the values themselves."""
    checks = (
        ("dim_measure", "source", dim_measure, MEASURE_SOURCES),
        ("dim_measure", "direction", dim_measure, MEASURE_DIRECTIONS),
        ("stg_ed_readings", "measure_id", readings, wh.ED_MEASURE_IDS),
    )
    parts = []
    for model, col, df, values in checks:
        c = F.col(col)
        bad = F.when(c.isNotNull() & ~c.isin(*values), c)
        parts.append(
            df.agg(F.array_sort(F.collect_set(bad)).alias("bad_values")).select(
                F.lit(model).alias("model"),
                F.lit(col).alias("column"),
                F.size("bad_values").cast("bigint").alias("failures"),
                "bad_values",
                (F.size("bad_values") == 0).alias("passed"),
            )
        )
    return _union(parts)


def key_duplication(df: DataFrame, table: str, key: Sequence[str]) -> DataFrame:
    """Rows, surplus rows and duplicated key groups on ``key`` (nulls equal)."""
    groups = df.groupBy(*key).agg(F.count(F.lit(1)).alias("_n"))
    return groups.agg(
        F.sum("_n").alias("n_rows"),
        (F.sum("_n") - F.count(F.lit(1))).alias("surplus_rows"),
        F.count_if(F.col("_n") > 1).alias("duplicate_groups"),
    ).select(
        F.lit(table).alias("table_name"),
        F.lit(",".join(key)).alias("key_columns"),
        F.coalesce(F.col("n_rows"), F.lit(0)).cast("bigint").alias("n_rows"),
        F.coalesce(F.col("surplus_rows"), F.lit(0)).cast("bigint").alias("surplus_rows"),
        F.col("duplicate_groups").cast("bigint"),
    )


READING_KEY = ("facility_id", "measure_id", "start_date", "end_date")


def restated_keys(care_export: DataFrame) -> DataFrame:
    """ED reading keys on more than one row: rows, distinct full rows, distinct scores.

    Rows are first counted per full row (map-side combine collapses the many
    exact repeats of a hot hospital), then per key.
    """
    ed = ed_rows(care_export)
    per_row = ed.groupBy(*CARE_EXPORT_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))
    per_key = per_row.groupBy(*READING_KEY).agg(
        F.sum("_n").alias("n_rows"),
        F.count(F.lit(1)).alias("n_versions"),
        F.count_distinct(F.struct("score")).alias("n_scores"),
    )
    return per_key.where(F.col("n_rows") > 1).select(
        *READING_KEY, F.col("n_rows").cast("bigint"), F.col("n_versions").cast("bigint"), F.col("n_scores").cast("bigint")
    )


def catalog_gaps(care_export: DataFrame, catalog: DataFrame) -> DataFrame:
    """Measures reported but not catalogued, and catalogued but never reported."""
    reported = care_export.groupBy("measure_id").agg(F.count(F.lit(1)).alias("n_rows"))
    listed = catalog.select("measure_id").distinct().withColumn("_listed", F.lit(True))
    both = reported.join(listed, "measure_id", "full_outer")
    return both.where(F.col("n_rows").isNull() | F.col("_listed").isNull()).select(
        "measure_id",
        F.when(F.col("_listed").isNull(), F.lit("uncatalogued")).otherwise(F.lit("unreported")).alias("gap"),
        F.coalesce(F.col("n_rows"), F.lit(0)).cast("bigint").alias("n_rows"),
    )


def source_match(s: wh.Staged, performance_export: DataFrame, fy: int) -> DataFrame:
    """Ids in both sources, ED only or performance only, with how many needed padding repairs."""
    e = s.hospitals.select("ccn").distinct().withColumn("_in_e", F.lit(True))
    bronze_rows = clean(performance_export.withColumn("_written", F.col("facility_id")), PERFORMANCE_SCORES)
    h = (
        bronze_rows.select(
            F.col("facility_id").alias("ccn"),
            F.col("fiscal_year").cast("int").alias("fiscal_year"),
            "_written",
        )
        .where(F.col("fiscal_year") == fy)
        .groupBy("ccn")
        .agg(F.max(F.col("_written") != F.col("ccn")).alias("_repaired"))
        .withColumn("_in_h", F.lit(True))
    )
    both = e.join(h, "ccn", "full_outer")
    cls = (
        F.when(F.col("_in_e").isNotNull() & F.col("_in_h").isNotNull(), F.lit("both"))
        .when(F.col("_in_e").isNotNull(), F.lit("ed_only"))
        .otherwise(F.lit("hvbp_only"))
    )
    return both.groupBy(cls.alias("match_class")).agg(
        F.count(F.lit(1)).alias("n_hospitals"),
        F.count_if(F.coalesce(F.col("_repaired"), F.lit(False))).alias("n_repaired"),
    )


COMPARED_ATTRIBUTES = ("hospital_name", "city", "state", "zip_code", "county")


def attribute_conflicts(s: wh.Staged, fy: int) -> DataFrame:
    """For hospitals in both sources, each attribute whose cleaned values differ exactly."""
    e = s.hospitals.select("ccn", *[F.col(a).alias(f"_e_{a}") for a in COMPARED_ATTRIBUTES])
    h = s.scores.where(F.col("fiscal_year") == fy).select(
        "ccn", *[F.col(a).alias(f"_h_{a}") for a in COMPARED_ATTRIBUTES]
    )
    both = e.join(h, "ccn")
    pairs = F.array(
        *[
            F.struct(F.lit(a).alias("attribute"), F.col(f"_e_{a}").alias("ed_value"), F.col(f"_h_{a}").alias("hvbp_value"))
            for a in COMPARED_ATTRIBUTES
        ]
    )
    return (
        both.select("ccn", F.inline(pairs))
        .where(~F.col("ed_value").eqNullSafe(F.col("hvbp_value")))
        .select("ccn", "attribute", "ed_value", "hvbp_value")
    )


def _unique_checks(df: DataFrame, rules: Sequence[q.Unique], model: str) -> DataFrame:
    """How many keys of each rule occur more than once, for all rules of a model in one shuffle."""
    return q.duplicate_groups(df, {rule.name: rule.columns for rule in rules}).select(
        F.lit(model).alias("model"),
        F.col("name").alias("check_name"),
        (F.col("duplicate_groups") == 0).alias("passed"),
        F.col("duplicate_groups").alias("failure_count"),
    )


def model_checks(s: wh.Staged, fy: int) -> DataFrame:
    """The forty declared model checks: not-null, unique, relationships, accepted values, expressions.

    The staging views are checked over all years, the models as built for ``fy``.
    Each model is computed once, from those before it.
    """
    s = replace(s, **{part: getattr(s, part).checkpoint(eager=True) for part in ("scores", "hospitals", "readings")})
    w = wh.build_staged(s, [fy])
    w = replace(w, **{part: getattr(w, part).checkpoint(eager=True) for part in ("dim_hospital", "ed_summary", "fact_ed_measure", "fact_domain_score", "fact_performance")})
    mart = wh.mart(w, ranks=False).drop(wh.YEAR).checkpoint(eager=True)
    m = _models(w)
    fy_readings = s.readings
    ed_summary = w.ed_summary.drop(wh.YEAR)
    perf = w.fact_performance
    per_model: list[tuple[str, DataFrame, list[q.Rule]]] = [
        (
            "stg_hvbp__scores",
            s.scores,
            [
                q.Unique.on("ccn", "fiscal_year"),
                q.NotNull.on("ccn"),
                q.NotNull.on("fiscal_year"),
                q.NotNull.on("total_performance_score"),
            ],
        ),
        ("stg_hospital__attributes", s.hospitals, [q.NotNull.on("ccn"), q.Unique.on("ccn")]),
        (
            "stg_ed__throughput",
            fy_readings,
            [
                q.NotNull.on("ccn"),
                q.NotNull.on("measure_id"),
                q.AcceptedValues("accepted_values[measure_id]", "measure_id", wh.ED_MEASURE_IDS),
            ],
        ),
        ("int_hospital_ed_summary", ed_summary, [q.NotNull.on("ccn"), q.Unique.on("ccn")]),
        (
            "dim_hospital",
            m["dim_hospital"],
            [
                q.Expression("expression[length(ccn) = 6]", F.length("ccn") == 6),
                q.NotNull.on("hospital_key"),
                q.Unique.on("hospital_key"),
                q.NotNull.on("ccn"),
                q.Unique.on("ccn"),
                q.NotNull.on("present_in_hvbp"),
                q.NotNull.on("present_in_ed"),
            ],
        ),
        (
            "dim_measure",
            m["dim_measure"],
            [
                q.NotNull.on("measure_key"),
                q.Unique.on("measure_key"),
                q.AcceptedValues("accepted_values[source]", "source", MEASURE_SOURCES),
                q.AcceptedValues("accepted_values[direction]", "direction", MEASURE_DIRECTIONS),
            ],
        ),
        ("dim_fiscal_period", m["dim_fiscal_period"], [q.NotNull.on("fiscal_period_key"), q.Unique.on("fiscal_period_key")]),
        (
            "fact_ed_measure",
            m["fact_ed_measure"],
            [q.NotNull.on("hospital_key"), q.NotNull.on("measure_key"), q.NotNull.on("period_key")],
        ),
        (
            "fact_hvbp_domain_score",
            m["fact_domain_score"],
            [
                q.NotNull.on("hospital_key"),
                q.Expression(
                    "expression[domain_score between 0 and 100]",
                    F.col("domain_score").between(0, 100),
                    F.col("domain_score").isNotNull(),
                ),
            ],
        ),
        (
            "fact_hvbp_performance",
            perf,
            [
                q.Unique.on("hospital_key", "fiscal_year"),
                q.NotNull.on("hospital_key"),
                q.NotNull.on("total_performance_score"),
                q.Expression(
                    "expression[total_performance_score between 0 and 100]",
                    F.col("total_performance_score").between(0, 100),
                ),
            ],
        ),
        ("mart_ed_performance_vs_hvbp", mart, [q.NotNull.on("hospital_key"), q.Unique.on("hospital_key")]),
    ]
    parts = []
    for model, df, rules in per_model:
        unique = [r for r in rules if isinstance(r, q.Unique)]
        if unique:
            parts.append(_unique_checks(df, unique, model))
        others = [r for r in rules if not isinstance(r, q.Unique)]
        parts.append(q.evaluate(df, others, model).withColumnRenamed("table_name", "model"))
    rel = relationship_counts(m).select(
        F.when(F.col("child") == "fact_domain_score", F.lit("fact_hvbp_domain_score"))
        .when(F.col("child") == "fact_performance", F.lit("fact_hvbp_performance"))
        .otherwise(F.col("child"))
        .alias("model"),
        F.concat(F.lit("relationships["), F.col("column"), F.lit("]")).alias("check_name"),
        "passed",
        F.col("orphans").cast("bigint").alias("failure_count"),
    )
    return _union([*parts, rel])


# Jobs -----------------------------------------------------------------------


def ccn_length_check(spark: SparkSession, root: str, fy: int = models.FY) -> DataFrame:
    """Hospital dimension rows whose id is not exactly six characters."""
    return length_check(models.dim_hospital(spark, root, fy))


def fact_relationship_check(spark: SparkSession, root: str, fy: int = models.FY) -> DataFrame:
    """Orphaned fact keys for every declared relationship."""
    return relationship_counts(_models(wh.build(RawTables.load(spark, root), [fy])))


def accepted_values_check(spark: SparkSession, root: str) -> DataFrame:
    """Values outside the declared accepted lists of the measure dimension and the readings view."""
    raw = RawTables.load(spark, root)
    return accepted_values(wh.dim_measure(raw.measure_catalog), wh.stage(raw).readings)


def reading_key_uniqueness(spark: SparkSession, root: str) -> DataFrame:
    """Key duplication of both raw exports: surplus rows and duplicated key groups."""
    return key_duplication(read_table(spark, root, CARE_EXPORT), "care_export", READING_KEY).unionByName(
        key_duplication(read_table(spark, root, PERFORMANCE_EXPORT), "performance_export", ("facility_id", "fiscal_year"))
    )


def restated_reading_keys(spark: SparkSession, root: str) -> DataFrame:
    """ED reading keys repeated in the raw export and whether the repeats disagree."""
    return restated_keys(read_table(spark, root, CARE_EXPORT))


def measure_catalog_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Measures reported but uncatalogued, and catalogued but never reported."""
    raw = RawTables.load(spark, root)
    return catalog_gaps(raw.care_export, raw.measure_catalog)


def source_match_report(spark: SparkSession, root: str, fy: int = models.FY) -> DataFrame:
    """Hospital ids matched between the ED source and one year's performance source."""
    raw = RawTables.load(spark, root)
    return source_match(wh.stage(raw), raw.performance_export, fy)


def hospital_attribute_conflicts(spark: SparkSession, root: str, fy: int = models.FY) -> DataFrame:
    """Attributes of hospitals in both sources that disagree after cleaning."""
    return attribute_conflicts(wh.stage(RawTables.load(spark, root)), fy)


def warehouse_checks(spark: SparkSession, root: str, fy: int = models.FY) -> DataFrame:
    """The forty declared warehouse model checks as one report (model, check, passed, failures)."""
    return model_checks(wh.stage(wh.checked_lookups(RawTables.load(spark, root))), fy)


def probable_matches(scores: DataFrame, hospitals: DataFrame) -> DataFrame:
    """Scored ids without an ED hospital, each with the ED hospitals of the same name, state and ZIP code.

    Case and the width of white space don't matter.  An id without a match has one row with null candidates.
    """

    def plain(c: str) -> Column:
        return F.lower(F.regexp_replace(c, r"[\s\x0B\x{A0}]+", " "))

    def place() -> list[Column]:
        return [plain("hospital_name").alias("_name"), plain("state").alias("_state"), F.lpad("zip_code", 5, "0").alias("_zip")]

    known = hospitals.select("ccn").distinct()
    unmatched = scores.where(F.col("ccn").isNotNull()).join(known, "ccn", "left_anti")
    years = unmatched.groupBy("ccn").agg(F.count_distinct("fiscal_year").alias("n_years"))
    candidates = hospitals.select(F.col("ccn").alias("candidate_ccn"), F.col("hospital_name").alias("candidate_name"), *place())
    links = unmatched.select("ccn", *place()).distinct().join(candidates, ["_name", "_state", "_zip"])
    links = links.select("ccn", "candidate_ccn", "candidate_name").distinct()
    return years.join(links, "ccn", "left").select("ccn", "n_years", "candidate_ccn", "candidate_name")


def unmatched_hospital_links(spark: SparkSession, root: str) -> DataFrame:
    """Find the hospital that a scored id unknown to the ED export probably belongs to."""
    staged = wh.stage(RawTables.load(spark, root))
    return probable_matches(staged.scores, staged.hospitals)
