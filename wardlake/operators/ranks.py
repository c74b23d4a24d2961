"""Order statistics without funnelling a group through one task.

A plain ``Window.partitionBy(g).orderBy(x)`` sends every row of a group to a
single task; with a handful of groups (or none) that task holds a large share
of the table.  Here rows are first counted per distinct value, and the counts
are sorted once by group and value over all tasks.  Running counts are taken
inside each partition of that sort, and what the earlier partitions hold of a
group (one number per partition and group) is added.

From ``value_positions`` follow percent ranks, average (tie) ranks and exact
interpolated quantiles.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_GROUP = "_grp"
# Groups whose sizes are sent to every task; more are joined by a shuffle.
MAX_GROUPS = 100_000


def join_on(left: DataFrame, right: DataFrame, cols: Sequence[str], how: str = "inner") -> DataFrame:
    """Join on equal (null-safe) columns, keeping the left copy of each."""
    renamed = right.select(*[F.col(c).alias(f"_r_{c}") if c in cols else F.col(c) for c in right.columns])
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).eqNullSafe(F.col(f"_r_{c}"))
    return left.join(renamed, cond, how).drop(*[f"_r_{c}" for c in cols])


def value_positions(df: DataFrame, value: str, groups: Sequence[str] = ()) -> DataFrame:
    """For each group and distinct non-null ``value``: its row count and the rows below it.

    Columns: ``groups``, ``value``, ``n_eq`` (rows with this value), ``n_below``
    (rows of the group with a strictly smaller value) and ``n_group`` (non-null
    rows of the group).  Null group values form one group.
    """
    groups = list(groups)
    g = groups if groups else [_GROUP]
    base = df if groups else df.withColumn(_GROUP, F.lit(0))
    counts = base.where(F.col(value).isNotNull()).groupBy(*g, value).agg(F.count(F.lit(1)).alias("n_eq"))
    # Stored, since partitions are numbered: both uses below must see the same ones.
    ordered = counts.repartitionByRange(*g, value).withColumn("_part", F.spark_partition_id()).checkpoint(eager=True)

    in_part = Window.partitionBy(*g, "_part").orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = ordered.withColumn("_below_local", F.sum("n_eq").over(in_part) - F.col("n_eq"))
    earlier = Window.partitionBy(*g).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        ordered.groupBy(*g, "_part")
        .agg(F.sum("n_eq").alias("_rows"))
        .select(
            *g,
            "_part",
            F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_offset"),
            F.sum("_rows").over(Window.partitionBy(*g)).alias("n_group"),
        )
    )
    out = join_on(local, offsets, [*g, "_part"]).select(
        *g, value, "n_eq", (F.col("_offset") + F.col("_below_local")).alias("n_below"), "n_group"
    )
    return out if groups else out.drop(_GROUP)


def percent_rank_nulls_last(
    df: DataFrame, value: str, groups: Sequence[str], out: str, source: DataFrame | None = None
) -> DataFrame:
    """Add ``(r - 1) / (n - 1)`` of ``value`` within ``groups``, nulls ranked last.

    ``r`` is 1 plus the group's rows with a smaller value; null values count as
    larger than every value and tie with each other; ``n`` counts all rows of
    the group (nulls included); the rank is 0 when ``n = 1``.  Null group values
    form one group.  ``source`` may name a stored table with the same rows, so
    that a second rank isn't counted on top of the first one's plan.
    """
    groups = list(groups)
    source = df if source is None else source
    pos = value_positions(source, value, groups).select(*groups, value, F.col("n_below").alias("_below"))
    sizes = source.groupBy(*groups).agg(
        F.count(F.lit(1)).alias("_n_all"), F.count(F.col(value)).alias("_n_nonnull")
    ).checkpoint(eager=True)
    if sizes.count() <= MAX_GROUPS:  # else a large group would meet in one task
        sizes = F.broadcast(sizes)
    # Rows without a value need no position; joined, they would all meet on one key.
    valued = join_on(df.where(F.col(value).isNotNull()), pos, [*groups, value], "left")
    others = df.where(F.col(value).isNull()).withColumn("_below", F.lit(None).cast("bigint"))
    sized = join_on(valued.unionByName(others), sizes, groups, "left")
    below = F.coalesce("_below", "_n_nonnull")
    rank = F.when(F.col("_n_all") <= 1, F.lit(0.0)).otherwise(below.cast("double") / (F.col("_n_all") - 1).cast("double"))
    return sized.withColumn(out, rank).drop("_below", "_n_all", "_n_nonnull")


def average_ranks(df: DataFrame, value: str, out: str, groups: Sequence[str] = ()) -> DataFrame:
    """Distinct non-null values of ``value`` in each group with their average (tie) rank, 1-based."""
    pos = value_positions(df, value, groups)
    return pos.select(*groups, value, (F.col("n_below") + (F.col("n_eq") + 1) / 2.0).alias(out))


def exact_quantiles(
    df: DataFrame, value: str, fractions: Sequence[float], groups: Sequence[str] = ()
) -> DataFrame:
    """Interpolated quantiles per group: position ``(m - 1) p`` of the ``m`` sorted non-null values.

    One row per group with at least one non-null value: ``groups``, ``n``,
    ``lo`` and ``hi`` (smallest and greatest value) and one column ``q0, q1, ...``
    per fraction.
    """
    groups = list(groups)
    g = groups if groups else [_GROUP]
    base = df if groups else df.withColumn(_GROUP, F.lit(0))
    pos = value_positions(base, value, g)

    def covers(k: Column) -> Column:
        return (F.col("n_below") <= k) & (k < F.col("n_below") + F.col("n_eq"))

    wanted = []
    for i, p in enumerate(fractions):
        idx = (F.col("n_group") - 1) * F.lit(float(p))
        lo = F.floor(idx)
        hi = F.ceil(idx)
        wanted.append(
            (
                F.max(F.when(covers(lo), F.col(value))).alias(f"_lo{i}"),
                F.max(F.when(covers(hi), F.col(value))).alias(f"_hi{i}"),
                F.max(idx - lo).alias(f"_frac{i}"),
            )
        )
    aggs = [a for triple in wanted for a in triple]
    picked = pos.groupBy(*g).agg(
        F.max("n_group").alias("n"), F.min(value).alias("lo"), F.max(value).alias("hi"), *aggs
    )
    cols = [
        (F.col(f"_lo{i}") + (F.col(f"_hi{i}") - F.col(f"_lo{i}")) * F.col(f"_frac{i}")).alias(f"q{i}")
        for i in range(len(fractions))
    ]
    out = picked.select(*g, "n", "lo", "hi", *cols)
    return out if groups else out.drop(_GROUP)
