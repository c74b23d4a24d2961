"""Long-to-wide and wide-to-long reshaping."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def pivot_max(
    df: DataFrame,
    keys: Sequence[str],
    pivot: str,
    columns: Mapping[str, tuple[str, str]],
) -> DataFrame:
    """One row per key; ``columns`` maps an output name to (pivot value, value column).

    Each output is the greatest value among the key's rows with that pivot
    value.  Conditional aggregates need a single shuffle and combine map-side,
    unlike ``groupBy().pivot()``, which also has to discover the pivot values.
    """
    aggs = [
        F.max(F.when(F.col(pivot) == F.lit(pv), F.col(vc))).alias(out)
        for out, (pv, vc) in columns.items()
    ]
    return df.groupBy(*keys).agg(*aggs)


def unpivot_columns(
    df: DataFrame,
    keep: Sequence[str],
    columns: Sequence[tuple[str, Mapping[str, str]]],
    value_name: str,
) -> DataFrame:
    """Wide to long in one pass: each (column, labels) pair becomes a row, nulls kept.

    ``labels`` are constant text columns attached to that row (for example a
    measure id and a domain).
    """
    structs = []
    for col, labels in columns:
        fields = [F.lit(v).alias(k) for k, v in labels.items()]
        structs.append(F.struct(*fields, F.col(col).alias(value_name)))
    return df.select(*keep, F.inline(F.array(*structs)))
