"""Read queries over the mart, computed for every hospital at once.

Profiles, measure lists and peer lists are built as nested columns for all
hospitals in a few shuffles; a single hospital's answer is a filter on them.
Paging uses keyset positions, so a page costs a top-k however deep it is.

Jobs that take ``stored`` read the tables of a stored warehouse
(``wardlake.plans.stored``) instead of building them from the raw exports.
"""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardlake.functions.formatting import shortest_decimal
from wardlake.functions.keys import fingerprint
from wardlake.operators.paging import (
    Position,
    SortSpec,
    check_limit,
    equality_filters,
    global_positions,
    page,
    parse_sort,
    store_sorted,
    stored_page,
)
from wardlake.operators.topk import peer_lists
from wardlake.plans import models, stored as stored_tables
from wardlake.plans import warehouse as wh
from wardlake.session import run_folder
from wardlake.sources.tables import RawTables

MEASURE_FIELDS = ("measure_id", "measure_name", "domain", "direction", "unit", "reported_value", "score_raw")
PROFILE_FIELDS = (
    "ccn",
    "hospital_name",
    "city",
    "state",
    "zip_code",
    "present_in_ed",
    "present_in_hvbp",
    "total_performance_score",
    "synthetic_tier_label",
    "estimated_dollar_impact_synthetic",
    "payment_adjustment_factor",
)
PEER_FIELDS = ("ccn", "hospital_name", "state", "ed_volume_category", "ed_boarding_time_minutes", "total_performance_score")
SORTABLE = ("ccn", "hospital_name", "state", "total_performance_score", "ed_boarding_time_minutes")
FILTERABLE = ("state", "ed_volume_category", "synthetic_tier_label")
LIST_COLUMNS = ("ccn", "hospital_name", "state", "total_performance_score", "ed_volume_category")
MIN_PEERS, MAX_PEERS, DEFAULT_PEERS = 1, 50, 10


def measure_detail(w: wh.Warehouse, ccn: str | None = None) -> DataFrame:
    """ED readings and domain scores per hospital, stacked, with their measure descriptions."""
    return _described(w.fact_ed_measure, w.fact_domain_score, wh.dim_measure(w.staged.measure_catalog), ccn)


def _described(readings: DataFrame, domains: DataFrame, measures: DataFrame, ccn: str | None = None) -> DataFrame:
    readings = readings.select("ccn", "measure_id", "reported_value", "score_raw")
    domains = domains.select(
        "ccn",
        "measure_id",
        F.col("domain_score").alias("reported_value"),
        shortest_decimal(F.col("domain_score")).alias("score_raw"),
    )
    stacked = readings.unionByName(domains)
    if ccn is not None:
        stacked = stacked.where(F.col("ccn") == F.lit(ccn))
    measures = measures.select("measure_id", "measure_name", "domain", "direction", "unit")
    return stacked.join(measures, "measure_id").select("ccn", *MEASURE_FIELDS)


def stored_measure_detail(tables: Mapping[str, DataFrame], ccn: str | None = None) -> DataFrame:
    """The same detail from one year's stored facts, whose keys lead back to hospital and measure ids."""
    hospitals = tables["dim_hospital"].select("hospital_key", "ccn").distinct()
    measures = tables["dim_measure"].select("measure_key", "measure_id").distinct()
    readings, domains = (tables[f].join(hospitals, "hospital_key").join(measures, "measure_key") for f in ("fact_ed_measure", "fact_domain_score"))
    return _described(readings, domains, tables["dim_measure"], ccn)


def profiles(mart: DataFrame, detail: DataFrame) -> DataFrame:
    """Every mart hospital with its measures as a sorted array (empty, never null)."""
    entry = F.struct(
        F.col("measure_id").alias("_k1"),
        F.col("score_raw").alias("_k2"),
        F.struct(*MEASURE_FIELDS).alias("m"),
    )
    lists = detail.groupBy("ccn").agg(F.array_sort(F.collect_list(entry)).alias("_entries"))
    measures_type = T.ArrayType(detail.select(F.struct(*MEASURE_FIELDS).alias("m")).schema["m"].dataType)
    joined = mart.select(*PROFILE_FIELDS).join(lists, "ccn", "left")
    measures = F.coalesce(F.transform("_entries", lambda e: e["m"]), F.array().cast(measures_type))
    return joined.select(*PROFILE_FIELDS, measures.alias("measures"))


def peers(mart: DataFrame, k: int = DEFAULT_PEERS) -> DataFrame:
    """Each hospital's boarding time, percentiles and its k fastest peers by state and by volume."""
    if not MIN_PEERS <= k <= MAX_PEERS:
        raise ValueError(f"k must be between {MIN_PEERS} and {MAX_PEERS}, got {k}")
    by_state = peer_lists(mart, "ccn", "state", "ed_boarding_time_minutes", PEER_FIELDS, k, "state_peers")
    by_volume = peer_lists(
        mart, "ccn", "ed_volume_category", "ed_boarding_time_minutes", PEER_FIELDS, k, "volume_peers"
    )
    base = mart.select(
        "ccn",
        "ed_boarding_time_minutes",
        "boarding_time_percentile_in_state",
        "boarding_time_percentile_in_volume_peer_group",
    )
    return base.join(by_state, "ccn").join(by_volume, "ccn")


def _filter(filters: Mapping[str, Any] | None) -> Column:
    filters = dict(filters or {})
    if filters.get("state") is not None:
        filters["state"] = str(filters["state"]).upper()
    return equality_filters(filters, FILTERABLE)


def list_page(
    mart: DataFrame,
    filters: Mapping[str, Any] | None = None,
    sort: str = "ccn",
    descending: bool = False,
    limit: int = 50,
    position: Position | None = None,
) -> DataFrame:
    """One page of the filtered, sorted list with ``page_pos`` and ``has_more``.

    The sort field and ccn of the last row give the next position (see
    ``next_page_position``).
    """
    spec = parse_sort(sort, descending, SORTABLE)
    rows = mart.where(_filter(filters))
    return page(rows, spec, "ccn", limit, position, LIST_COLUMNS)


def store_list(mart: DataFrame, folder: str, sort: str = "ccn", descending: bool = False) -> None:
    """Store the hospital list in one sort order, for pages that read only their part of it."""
    columns = dict.fromkeys([*LIST_COLUMNS, sort, *FILTERABLE])
    store_sorted(mart.select(*columns), parse_sort(sort, descending, SORTABLE), "ccn", folder)


def stored_list_page(
    spark: SparkSession,
    folder: str,
    filters: Mapping[str, Any] | None = None,
    sort: str = "ccn",
    descending: bool = False,
    limit: int = 50,
    position: Position | None = None,
) -> DataFrame:
    """The page that ``list_page`` gives, from a list stored in the same order by ``store_list``."""
    spec = parse_sort(sort, descending, SORTABLE)
    return stored_page(spark, folder, spec, "ccn", limit, position, LIST_COLUMNS, _filter(filters))


def next_page_position(page_df: DataFrame, sort: str, descending: bool) -> Position | None:
    """The position after the last row of a page (reads one row)."""
    spec = SortSpec(sort, descending)
    last = page_df.orderBy(F.col("page_pos").desc()).select(sort, "ccn").limit(1).collect()
    return Position(last[0][sort], last[0]["ccn"], spec) if last else None


def page_walk(
    mart: DataFrame,
    filters: Mapping[str, Any] | None = None,
    sort: str = "ccn",
    descending: bool = False,
    limit: int = 50,
) -> DataFrame:
    """The whole filtered list as consecutive pages: (page, page_pos, ccn).

    Equal to following keyset positions page by page, but computed at once:
    rows are numbered in the sort order by a distributed sort with
    per-partition offsets, and the number gives the page and position.
    """
    check_limit(limit)
    spec = parse_sort(sort, descending, SORTABLE)
    numbered = global_positions(mart.where(_filter(filters)).select("ccn", spec.field), spec, "ccn", "_pos")
    return numbered.select(
        ((F.col("_pos") - 1) / limit + 1).cast("int").alias("page"),
        ((F.col("_pos") - 1) % limit + 1).cast("int").alias("page_pos"),
        "ccn",
    )


def fingerprints(profile_rows: DataFrame) -> DataFrame:
    """SHA-256 of each profile's canonical JSON (all fields, nested order, nulls written)."""
    return profile_rows.select("ccn", fingerprint(*PROFILE_FIELDS, "measures").alias("fingerprint"))


def changes(current: DataFrame, previous: DataFrame) -> DataFrame:
    """Hospitals added, removed or changed between two tables of fingerprints."""
    cur = current.select("ccn", F.col("fingerprint").alias("_now"))
    prev = previous.select("ccn", F.col("fingerprint").alias("_before"))
    both = cur.join(prev, "ccn", "full_outer")
    change = (
        F.when(F.col("_before").isNull(), F.lit("added"))
        .when(F.col("_now").isNull(), F.lit("removed"))
        .when(F.col("_now") != F.col("_before"), F.lit("changed"))
    )
    return both.select("ccn", change.alias("change")).where(F.col("change").isNotNull())


# Blocks of ids whose fingerprints are stored together; builds that are compared need the same number.
ID_BLOCKS = 64


def store_fingerprints(profile_rows: DataFrame, folder: str, blocks: int = ID_BLOCKS) -> None:
    """Store each profile's fingerprint by block of ids, and one digest for each block.

    A block's digest doesn't depend on the order of its records.
    """
    spark = profile_rows.sparkSession
    block = F.pmod(F.xxhash64("ccn"), F.lit(blocks)).cast("int")
    rows = fingerprints(profile_rows).withColumn("block", block)
    rows.hint("rebalance", F.col("block")).write.mode("overwrite").partitionBy("block").parquet(f"{folder}/records")
    records = spark.read.schema(rows.schema).parquet(f"{folder}/records")
    parts = [F.bit_xor(F.xxhash64(F.lit(seed), "ccn", "fingerprint")).cast("string") for seed in (1, 2)]
    digest = F.concat_ws(":", F.count(F.lit(1)).cast("string"), *parts)
    records.groupBy("block").agg(digest.alias("digest")).write.mode("overwrite").parquet(f"{folder}/blocks")


def differing_blocks(spark: SparkSession, current: str, previous: str) -> list[int]:
    """The blocks whose digests differ between two builds stored by ``store_fingerprints``."""
    now, before = (spark.read.parquet(f"{folder}/blocks") for folder in (current, previous))
    both = now.join(before.withColumnRenamed("digest", "_before"), "block", "full_outer")
    return sorted(r["block"] for r in both.where(~F.col("digest").eqNullSafe(F.col("_before"))).select("block").collect())


def stored_changes(spark: SparkSession, current: str, previous: str) -> DataFrame:
    """Hospitals added, removed or changed between two stored builds; blocks with equal digests aren't read."""
    blocks = differing_blocks(spark, current, previous)
    schema = "ccn string, fingerprint string, block int"
    now, before = (spark.read.schema(schema).parquet(f"{folder}/records").where(F.col("block").isin(blocks)) for folder in (current, previous))
    return changes(now, before)


def _build(spark: SparkSession, root: str, fy: int) -> tuple[wh.Warehouse, DataFrame]:
    w = wh.build(RawTables.load(spark, root), [fy])
    return w, wh.mart(w, ranks=False).drop(wh.YEAR)


def build_profiles(spark: SparkSession, root: str, fy: int) -> DataFrame:
    w, mart = _build(spark, root, fy)
    return profiles(mart, measure_detail(w))


# Jobs -----------------------------------------------------------------------


def hospital_measure_detail(
    spark: SparkSession, root: str, fy: int = models.FY, ccn: str | None = None, stored: Mapping[str, DataFrame] | None = None
) -> DataFrame:
    """Each hospital's ED readings and domain scores with measure descriptions."""
    if stored:
        return stored_measure_detail(stored_tables.of_year(stored, fy), ccn)
    return measure_detail(wh.build(RawTables.load(spark, root), [fy]), ccn)


def hospital_profiles(
    spark: SparkSession, root: str, fy: int = models.FY, ccn: str | None = None, stored: Mapping[str, DataFrame] | None = None
) -> DataFrame:
    """Profile documents of every hospital (or the one with ``ccn``)."""
    if stored:
        tables = stored_tables.of_year(stored, fy)
        out = profiles(tables[wh.MART], stored_measure_detail(tables, ccn))
    else:
        out = build_profiles(spark, root, fy)
    return out if ccn is None else out.where(F.col("ccn") == F.lit(ccn))


def peer_comparisons(
    spark: SparkSession, root: str, fy: int = models.FY, k: int = DEFAULT_PEERS, stored: Mapping[str, DataFrame] | None = None
) -> DataFrame:
    """Every hospital's boarding time, percentiles and k fastest state and volume peers."""
    return peers(_mart(spark, root, fy, stored, ranks=True), k)


def _mart(spark: SparkSession, root: str, fy: int, stored: Mapping[str, DataFrame] | None, ranks: bool = False) -> DataFrame:
    return stored_tables.of_year(stored, fy)[wh.MART] if stored else models.mart(spark, root, fy, ranks)


def hospital_list_page(
    spark: SparkSession,
    root: str,
    fy: int = models.FY,
    filters: Mapping[str, Any] | None = None,
    sort: str = "ccn",
    descending: bool = False,
    limit: int = 50,
    position: Position | None = None,
    stored: Mapping[str, DataFrame] | None = None,
) -> DataFrame:
    """One page of the filtered, sorted hospital list."""
    mart = _mart(spark, root, fy, stored)
    return list_page(mart, filters, sort, descending, limit, position).select("page_pos", *LIST_COLUMNS, "has_more")


def keyset_page_walk(
    spark: SparkSession,
    root: str,
    fy: int = models.FY,
    filters: Mapping[str, Any] | None = None,
    sort: str = "ccn",
    descending: bool = False,
    limit: int = 50,
    stored: Mapping[str, DataFrame] | None = None,
) -> DataFrame:
    """The whole filtered, sorted hospital list as pages."""
    return page_walk(_mart(spark, root, fy, stored), filters, sort, descending, limit)


def record_fingerprints(spark: SparkSession, root: str, fy: int = models.FY) -> DataFrame:
    """A content fingerprint of every hospital profile."""
    return fingerprints(build_profiles(spark, root, fy))


def fingerprint_changes(spark: SparkSession, root: str, fy: int = models.FY, fy_prev: int = 2025) -> DataFrame:
    """Hospitals whose profile was added, removed or changed between two fiscal-year builds."""
    folders = [run_folder(spark, f"fingerprints_{year}") for year in (fy, fy_prev)]
    for year, folder in zip((fy, fy_prev), folders, strict=True):
        store_fingerprints(build_profiles(spark, root, year), folder)
    return stored_changes(spark, *folders)


def profile_documents_export(spark: SparkSession, root: str, fy: int = models.FY) -> DataFrame:
    """Write every profile as one JSON document per line (nulls explicit) and read the folder back."""
    out = build_profiles(spark, root, fy)
    path = run_folder(spark, "hospital_profiles_json")
    out.write.mode("overwrite").option("ignoreNullFields", "false").json(path)
    return spark.read.schema(out.schema).json(path)
