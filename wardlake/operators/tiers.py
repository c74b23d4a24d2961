"""As-of lookup of a score in a table of tier thresholds."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RANGES = 64


def attach_tier(
    df: DataFrame,
    score: str,
    tiers: DataFrame,
    take: Sequence[str] = ("tier_label", "adjustment_rate"),
    threshold: str = "min_score",
) -> DataFrame:
    """Add the ``take`` columns of the tier with the greatest threshold not above ``score``.

    Null when the score is null or below every threshold.  The thresholds are
    cut into ranges that each begin at a threshold, so the band of a tier, up to
    the next threshold, lies in one range.  Scores and bands join on the range,
    however many tiers there are.
    """
    fractions = [i / RANGES for i in range(RANGES)]
    found = tiers.agg(F.percentile_approx(F.col(threshold).cast("double"), fractions)).first()[0]
    cuts = F.array(*[F.lit(c) for c in sorted(set(found or []))]).cast("array<double>")

    def range_of(value: Column) -> Column:
        return F.when(value.isNotNull(), F.size(F.filter(cuts, lambda c: c <= value)))

    bands = tiers.where(F.col(threshold).isNotNull()).withColumn("_range", range_of(F.col(threshold)))
    following = F.lead(threshold).over(Window.partitionBy("_range").orderBy(threshold))
    bands = bands.select(
        "_range",
        F.col(threshold).alias("_lower"),
        F.coalesce(following, F.get(cuts, F.col("_range"))).alias("_upper"),
        *take,
    )
    s = F.col(score)
    scored = df.withColumn("_score_range", range_of(s))
    cond = (F.col("_score_range") == F.col("_range")) & (s >= F.col("_lower")) & (F.col("_upper").isNull() | (s < F.col("_upper")))
    return scored.join(bands, cond, "left").drop("_score_range", "_range", "_lower", "_upper")
