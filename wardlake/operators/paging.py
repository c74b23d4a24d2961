"""Null-safe keyset (seek) paging over a sorted table, and whole-table walks.

A table that is paged often can be stored in its order, in numbered blocks
(``store_sorted``).  A page then reads the block of its position and what
follows until it is full, however long the table is.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

MIN_LIMIT = 1
MAX_LIMIT = 500
DEFAULT_LIMIT = 50
# Rows of one block of a table stored in its order.
BLOCK_ROWS = 1_000_000
BLOCK = "list_block"


@dataclass(frozen=True)
class SortSpec:
    """A sort field and direction; nulls come last in both directions, ties broken by the key."""

    field: str
    descending: bool = False

    def order(self, key: str) -> list[Column]:
        f, k = F.col(self.field), F.col(key)
        if self.descending:
            return [f.desc_nulls_last(), k.desc()]
        return [f.asc_nulls_last(), k.asc()]


@dataclass(frozen=True)
class Position:
    """The last row of a page: its sort value and key, under the sort it was taken with."""

    value: Any
    key: Any
    sort: SortSpec


def parse_sort(field: str, descending: bool, allowed: Sequence[str]) -> SortSpec:
    """A ``SortSpec`` for an allowed field; other names are rejected."""
    if field not in allowed:
        raise ValueError(f"cannot sort by {field!r}; allowed: {', '.join(allowed)}")
    return SortSpec(field, descending)


def check_limit(limit: int) -> int:
    if not MIN_LIMIT <= limit <= MAX_LIMIT:
        raise ValueError(f"limit must be between {MIN_LIMIT} and {MAX_LIMIT}, got {limit}")
    return limit


def after(position: Position | None, sort: SortSpec, key: str) -> Column:
    """Rows strictly later than ``position`` in the order of ``sort``.

    With ``op`` being ``>`` ascending and ``<`` descending and (v, id) the position:
    v null keeps ``c is null and k op id``; otherwise ``c op v``, or ``c = v and
    k op id``, or ``c is null`` (nulls sort after every value).
    """
    if position is None:
        return F.lit(True)
    if position.sort != sort:
        raise ValueError("the position was taken under another sort")
    c, k = F.col(sort.field), F.col(key)

    def later(a: Column, b: Any) -> Column:
        return a < F.lit(b) if sort.descending else a > F.lit(b)

    if position.value is None:
        return c.isNull() & later(k, position.key)
    return later(c, position.value) | ((c == F.lit(position.value)) & later(k, position.key)) | c.isNull()


def equality_filters(filters: Mapping[str, Any], allowed: Sequence[str]) -> Column:
    """AND of optional equality filters; ``None`` means no filter, unknown names are errors."""
    cond = F.lit(True)
    for name, value in filters.items():
        if name not in allowed:
            raise ValueError(f"unknown filter {name!r}; allowed: {', '.join(allowed)}")
        if value is not None:
            cond = cond & (F.col(name) == F.lit(value))
    return cond


def page(
    df: DataFrame,
    sort: SortSpec,
    key: str,
    limit: int,
    position: Position | None = None,
    columns: Sequence[str] = (),
) -> DataFrame:
    """One page: the first ``limit`` rows after ``position`` with ``page_pos`` and ``has_more``.

    Fetches ``limit + 1`` rows through a top-k (each task keeps only its own
    first ``limit + 1``), so the cost does not depend on how deep the page is.
    """
    check_limit(limit)
    order = sort.order(key)
    fetched = df.where(after(position, sort, key)).orderBy(*order).limit(limit + 1)
    w = Window.orderBy(*order)
    numbered = fetched.select(
        "*",
        F.row_number().over(w).alias("page_pos"),
        F.count(F.lit(1)).over(Window.partitionBy()).alias("_fetched"),
    )
    extra = [c for c in (sort.field, key) if c not in columns]
    return numbered.where(F.col("page_pos") <= limit).select(
        "page_pos", *columns, (F.col("_fetched") > limit).alias("has_more"), *extra
    )


def next_position(page_rows: Sequence[Any], sort: SortSpec, key: str) -> Position | None:
    """The position after the last row of a collected page (rows carry the sort field and key)."""
    if not page_rows:
        return None
    last = page_rows[-1]
    return Position(last[sort.field], last[key], sort)


def global_positions(df: DataFrame, sort: SortSpec, key: str, out: str = "position") -> DataFrame:
    """Number every row 1..n in the order of ``sort`` without funnelling rows through one task.

    The table is range-partitioned and sorted by Spark; each partition numbers
    its own rows, and a prefix sum over the per-partition counts (one row per
    partition) gives the offsets.  The numbered table is checkpointed so that
    counts and rows come from the same materialised sort even if a task is
    re-run.
    """
    ordered = df.orderBy(*sort.order(key)).select(
        "*",
        F.spark_partition_id().alias("_part"),
        F.monotonically_increasing_id().alias("_mono"),
    )
    local = ordered.withColumn("_local", F.col("_mono") - F.shiftleft(F.col("_part").cast("bigint"), 33))
    local = local.checkpoint(eager=True)
    counts = local.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))
    return (
        local.join(F.broadcast(offsets), "_part")
        .withColumn(out, F.col("_offset") + F.col("_local") + 1)
        .drop("_part", "_mono", "_local", "_offset")
    )


def store_sorted(df: DataFrame, sort: SortSpec, key: str, folder: str, block_rows: int = BLOCK_ROWS) -> None:
    """Store ``df`` in the order of ``sort``, in blocks of ``block_rows`` rows, with the last row of each block listed apart."""
    numbered = global_positions(df, sort, key, "_position").checkpoint(eager=True)
    blocked = numbered.withColumn(BLOCK, F.floor((F.col("_position") - 1) / block_rows))
    last = F.max_by(F.struct(F.col(sort.field).alias("last_value"), F.col(key).alias("last_key")), "_position")
    blocked.groupBy(BLOCK).agg(last.alias("last")).select(BLOCK, "last.*").write.mode("overwrite").parquet(f"{folder}/blocks")
    blocked.drop("_position").repartitionByRange(BLOCK).write.mode("overwrite").partitionBy(BLOCK).parquet(f"{folder}/rows")


def stored_page(
    spark: SparkSession,
    folder: str,
    sort: SortSpec,
    key: str,
    limit: int,
    position: Position | None = None,
    columns: Sequence[str] = (),
    where: Column | None = None,
) -> DataFrame:
    """The same page as ``page`` gives, from a table stored by ``store_sorted`` with the same ``sort``.

    Blocks before the position are never opened.  Reading goes on over twice as
    many blocks while the rows that pass ``where`` don't fill the page.
    """
    blocks = spark.read.parquet(f"{folder}/blocks")
    ends = blocks.select(BLOCK, *[F.col(c).alias(name) for name, c in {sort.field: "last_value", key: "last_key"}.items()])
    start, end = ends.where(after(position, sort, key)).agg(F.min(BLOCK), F.max(BLOCK)).collect()[0]
    rows = spark.read.parquet(f"{folder}/rows")
    rows = rows if where is None else rows.where(where)
    if start is None:
        return page(rows.where(F.lit(False)), sort, key, limit, position, columns)
    n = 2
    while True:
        found = rows.where(F.col(BLOCK).between(start, start + n - 1))
        if start + n > end or found.where(after(position, sort, key)).limit(limit + 1).count() > limit:
            return page(found, sort, key, limit, position, columns)
        n *= 2
