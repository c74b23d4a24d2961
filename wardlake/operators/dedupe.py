"""Deterministic de-duplication: the smallest row survives for each key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows that one task sorts, about: some 300 MB of wide text rows.
ROWS_PER_TASK = 500_000


def deal(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Shuffle rows by columns to as many tasks as the session asks for, or more where each would get too many rows."""
    tasks = -(-df.count() // ROWS_PER_TASK)
    usual = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(tasks, *by) if tasks > usual else df.repartition(*by)


def keep_smallest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str], deal_by: Sequence[str] = ()) -> DataFrame:
    """One row per ``keys``: the smallest by ``order`` compared left to right, nulls first.

    Written as ``min(struct(...))`` per key, so Spark combines rows before the
    shuffle (a key repeated on a third of all rows is reduced map-side) and the
    survivor never depends on partitioning.  Null keys form one group.
    Combining sorts all rows that a task reads.  Where most keys occur once that
    saves nothing, so with ``deal_by``, some or all of the keys, rows are dealt to tasks
    by these as they are read and sorted only there, in parts of bounded size.
    Output columns are ``keys`` followed by the other ``order`` columns, in the
    input's column order.
    """
    keys = list(keys)
    rest = [c for c in order if c not in keys]
    if not rest:
        return df.select(*keys).distinct()
    agg = (deal(df, deal_by) if deal_by else df).groupBy(*keys).agg(F.min(F.struct(*rest)).alias("_smallest"))
    out_cols = [c for c in df.columns if c in keys or c in rest]
    return agg.select(*[F.col(c) if c in keys else F.col(f"_smallest.{c}").alias(c) for c in out_cols])
