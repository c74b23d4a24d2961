"""Top-k rows per group and nested peer lists."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(
    df: DataFrame, groups: Sequence[str], order: Sequence[Column], k: int, rank_col: str = "rank"
) -> DataFrame:
    """The first ``k`` rows of each group in ``order`` (a total order), with their 1-based rank.

    ``row_number() <= k`` lets Spark insert a partial per-group limit before
    the shuffle, so at most ``k`` rows per group leave each map task however
    large the group is.
    """
    w = Window.partitionBy(*groups).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def peer_lists(
    df: DataFrame,
    key: str,
    group: str,
    sort_value: str,
    payload: Sequence[str],
    k: int,
    out: str,
) -> DataFrame:
    """For every row: the first ``k`` other rows of its group by ``sort_value`` (nulls last), then ``key``.

    Returns ``(key, out)`` where ``out`` is an array of ``payload`` structs;
    a null group gives an empty array.  Each group keeps only its first
    ``k + 1`` rows (enough to drop the subject itself), so the work is linear
    in the rows rather than quadratic in the group size.
    """
    grouped = df.where(F.col(group).isNotNull())
    order = [F.col(sort_value).asc_nulls_last(), F.col(key).asc()]
    leaders = top_k_per_group(grouped, [group], order, k + 1, "_peer_rank")
    entries = leaders.groupBy(group).agg(
        F.array_sort(
            F.collect_list(F.struct(F.col("_peer_rank"), F.struct(*payload).alias("peer")))
        ).alias("_leaders")
    )
    leaders_type = entries.schema["_leaders"].dataType
    joined = df.select(key, group).join(entries, group, "left")
    leaders_or_none = F.coalesce(F.col("_leaders"), F.array().cast(leaders_type))
    others = F.filter(leaders_or_none, lambda e: e["peer"][key] != F.col(key))
    peers = F.transform(F.slice(others, 1, k), lambda e: e["peer"])
    return joined.select(key, peers.alias(out))
