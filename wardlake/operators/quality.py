"""Data-quality rules evaluated as distributed aggregates.

Each rule contributes one aggregate expression, so any number of rules on a
table costs one pass over it.  Results are rows of a report table
``(table_name, check_name, passed, failure_count)``; only that small report is
ever brought to the driver.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

log = logging.getLogger(__name__)

REPORT_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("check_name", T.StringType()),
        T.StructField("passed", T.BooleanType()),
        T.StructField("failure_count", T.LongType()),
    ]
)

MISSING_COLUMN = -1


class QualityGateError(RuntimeError):
    """Raised when a gated load fails; lists every failed rule."""

    def __init__(self, table_name: str, failures: list[tuple[str, int]]):
        self.table_name = table_name
        self.failures = failures
        detail = "; ".join(f"{name}: {count}" for name, count in failures)
        super().__init__(f"quality gate failed for {table_name}: {detail}")


@dataclass(frozen=True)
class Rule:
    """A named check whose failure count is one aggregate over the table."""

    name: str

    def failures(self, df: DataFrame) -> Column:
        raise NotImplementedError


def _missing(df: DataFrame, cols: Iterable[str]) -> bool:
    return any(c not in df.columns for c in cols)


@dataclass(frozen=True)
class Unique(Rule):
    """Surplus rows on a key: rows minus distinct key combinations, nulls equal."""

    columns: tuple[str, ...] = ()

    @classmethod
    def on(cls, *columns: str) -> "Unique":
        return cls(f"unique[{','.join(columns)}]", tuple(columns))

    def failures(self, df: DataFrame) -> Column:
        if _missing(df, self.columns):
            return F.lit(MISSING_COLUMN).cast("bigint")
        return F.count(F.lit(1)) - F.count_distinct(F.struct(*self.columns))


@dataclass(frozen=True)
class NotNull(Rule):
    """Rows with a null in any listed column; a missing column fails with -1."""

    columns: tuple[str, ...] = ()

    @classmethod
    def on(cls, *columns: str) -> "NotNull":
        return cls(f"not_null[{','.join(columns)}]", tuple(columns))

    def failures(self, df: DataFrame) -> Column:
        if _missing(df, self.columns):
            return F.lit(MISSING_COLUMN).cast("bigint")
        any_null = F.lit(False)
        for c in self.columns:
            any_null = any_null | F.col(c).isNull()
        return F.count_if(any_null)


@dataclass(frozen=True)
class RowCountMin(Rule):
    """Shortfall below a minimum row count."""

    minimum: int = 0

    @classmethod
    def of(cls, minimum: int) -> "RowCountMin":
        return cls(f"row_count_min[{minimum}]", minimum)

    def failures(self, df: DataFrame) -> Column:
        return F.greatest(F.lit(self.minimum).cast("bigint") - F.count(F.lit(1)), F.lit(0).cast("bigint"))


@dataclass(frozen=True)
class Range(Rule):
    """Non-null values outside inclusive bounds; either bound may be absent."""

    column: str = ""
    minimum: float | None = None
    maximum: float | None = None

    @classmethod
    def of(cls, column: str, minimum: float | None = None, maximum: float | None = None) -> "Range":
        return cls(f"range[{column}]", column, minimum, maximum)

    def failures(self, df: DataFrame) -> Column:
        if _missing(df, [self.column]):
            return F.lit(MISSING_COLUMN).cast("bigint")
        c = F.col(self.column)
        bad = F.lit(False)
        if self.minimum is not None:
            bad = bad | (c < F.lit(self.minimum))
        if self.maximum is not None:
            bad = bad | (c > F.lit(self.maximum))
        return F.count_if(bad)


@dataclass(frozen=True)
class Expression(Rule):
    """Rows in scope where a predicate is false; a null predicate passes."""

    predicate: Column | None = None
    scope: Column | None = None

    def failures(self, df: DataFrame) -> Column:
        failing = ~F.coalesce(self.predicate, F.lit(True))
        if self.scope is not None:
            failing = F.coalesce(self.scope, F.lit(False)) & failing
        return F.count_if(failing)


@dataclass(frozen=True)
class AcceptedValues(Rule):
    """Distinct non-null values outside an accepted list."""

    column: str = ""
    values: tuple[str, ...] = ()

    def failures(self, df: DataFrame) -> Column:
        c = F.col(self.column)
        return F.count_distinct(F.when(~c.isin(*self.values), c))


def evaluate(df: DataFrame, rules: Sequence[Rule], table_name: str) -> DataFrame:
    """Every rule over ``df`` in one aggregate, expanded to one report row per rule."""
    counts = df.agg(*[r.failures(df).cast("bigint").alias(f"_r{i}") for i, r in enumerate(rules)])
    rows = F.array(
        *[
            F.struct(
                F.lit(table_name).alias("table_name"),
                F.lit(r.name).alias("check_name"),
                (F.col(f"_r{i}") == 0).alias("passed"),
                F.col(f"_r{i}").alias("failure_count"),
            )
            for i, r in enumerate(rules)
        ]
    )
    return counts.select(F.inline(rows))


def gate(df: DataFrame, rules: Sequence[Rule], table_name: str, halt: bool = True) -> list[tuple[str, int]]:
    """Run the rules; on failure raise (``halt``) or log a warning.  Returns the failures.

    Call it before writing so that a halted load writes nothing.
    """
    report = evaluate(df, rules, table_name).collect()
    failures = [(r.check_name, r.failure_count) for r in report if not r.passed]
    if failures:
        if halt:
            raise QualityGateError(table_name, failures)
        log.warning("quality gate for %s failed, landing anyway: %s", table_name, failures)
    return failures


def duplicate_groups(df: DataFrame, keys: Mapping[str, Sequence[str]]) -> DataFrame:
    """For each named key, how many of its values occur on more than one row: (name, duplicate_groups).

    All keys are counted in one shuffle by name and value.  Nulls are equal in a
    key of several columns; a null in a single-column key is no value.
    """
    values = [
        F.when(F.col(columns[0]).isNotNull() if len(columns) == 1 else F.lit(True), F.struct(F.lit(name).alias("name"), F.to_json(F.struct(*columns), {"ignoreNullFields": "false"}).alias("value")))
        for name, columns in keys.items()
    ]
    counts = df.select(F.explode(F.array_compact(F.array(*values))).alias("key")).groupBy("key").agg(F.count(F.lit(1)).alias("n"))
    found = counts.groupBy(F.col("key.name").alias("name")).agg(F.count_if(F.col("n") > 1).alias("duplicate_groups"))
    names = df.sparkSession.createDataFrame([(name,) for name in keys], "name string")
    return names.join(found, "name", "left").select("name", F.coalesce("duplicate_groups", F.lit(0)).alias("duplicate_groups"))


def orphans(child: DataFrame, child_col: str, parent: DataFrame, parent_col: str) -> DataFrame:
    """Child rows whose non-null key matches no parent value (an anti join)."""
    keys = parent.select(F.col(parent_col).alias("_parent_key")).distinct()
    return child.where(F.col(child_col).isNotNull()).join(
        keys, F.col(child_col) == F.col("_parent_key"), "left_anti"
    )
