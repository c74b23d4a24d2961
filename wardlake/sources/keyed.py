"""Stored tables in partitions by the hash of a key, so that a merge rewrites only those it touches.

A merge reads the partitions that its rows belong to, combines old and new rows,
and writes them back with Spark's dynamic partition overwrite.  All other files
stay as they are.  Combining must give the same result when the same rows arrive
again, so a merge that failed is simply run again.

Read the table anew after a merge: tables opened before list files that are gone.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

PART = "key_part"
# Choose more for tables whose partitions would be larger than a few gigabytes; a table must keep its number.
PARTS = 16


def part_of(by: Sequence[Column | str], parts: int = PARTS) -> Column:
    """The partition of a row; nulls are equal."""
    return F.pmod(F.xxhash64(*by), F.lit(parts)).cast("int")


def read_keyed(spark: SparkSession, path: str, parts: Sequence[int] | None = None) -> DataFrame:
    """The stored rows, of some partitions only if ``parts`` says which."""
    table = spark.read.parquet(path)
    return (table if parts is None else table.where(F.col(PART).isin(*parts))).drop(PART)


def touched_parts(rows: DataFrame, by: Sequence[Column | str], parts: int = PARTS) -> list[int]:
    """The partitions that ``rows`` belong to."""
    return sorted(r[0] for r in rows.select(part_of(by, parts)).distinct().collect())


def merge_keyed(
    spark: SparkSession,
    path: str,
    incoming: DataFrame,
    by: Sequence[Column | str],
    combine: Callable[[DataFrame, DataFrame], DataFrame],
    parts: int = PARTS,
) -> list[int]:
    """Combine ``incoming`` with the stored rows of its partitions; returns the partitions written.

    ``combine(stored, incoming)`` gets whole partitions and returns their new
    rows.  ``by`` names what decides the partition; rows that are combined must
    agree in it.
    """
    incoming = incoming.checkpoint(eager=True)
    touched = touched_parts(incoming, by, parts)
    if not touched:
        return []
    try:
        stored = read_keyed(spark, path, touched)
    except AnalysisException:  # nothing stored yet
        stored = incoming.limit(0)
    merged = combine(stored.select(*incoming.columns), incoming).withColumn(PART, part_of(by, parts))
    # Whole files for each partition; adaptive execution splits large ones.
    merged = merged.hint("rebalance", F.col(PART))
    merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(PART).parquet(path)
    return touched
