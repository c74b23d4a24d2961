"""Quality rules on small tables, several rules in one pass."""

import pytest
from pyspark.sql import functions as F

from wardlake.operators import quality as q

SCHEMA = "ward string, bed int, minutes double"


@pytest.fixture
def stays(spark):
    rows = [("a", 1, 12.5), ("a", 1, 90.0), ("a", 1, None), ("a", None, -1.0), (None, 2, 0.0), (None, 2, 240.0), ("b", None, 240.5)]
    return spark.createDataFrame(rows, SCHEMA)


def test_all_rules_of_a_table_in_one_report(stays):
    rules = [
        (q.Unique.on("ward", "bed"), 3),  # two surplus rows of (a, 1), one of (null, 2)
        (q.Unique.on("ward"), 4),  # null is one more value
        (q.NotNull.on("minutes"), 1),
        (q.NotNull.on("ward", "bed"), 4),
        (q.NotNull.on("ward", "room"), q.MISSING_COLUMN),
        (q.Unique.on("room"), q.MISSING_COLUMN),
        (q.RowCountMin.of(7), 0),
        (q.RowCountMin.of(10), 3),
        (q.Range.of("minutes", 0, 240), 2),
        (q.Range.of("minutes", maximum=100), 2),
        (q.Range.of("minutes", minimum=0), 1),
        (q.Range.of("minutes"), 0),
        (q.AcceptedValues("wards", "ward", ("a",)), 1),
        (q.Expression("in bed", F.col("bed") > 1), 3),  # a null bed passes
        (q.Expression("short in a", F.col("minutes") < 60, F.col("ward") == "a"), 1),
    ]
    report = q.evaluate(stays, [rule for rule, _ in rules], "stays").collect()
    assert [(r.table_name, r.passed, r.failure_count) for r in report] == [("stays", n == 0, n) for _, n in rules]


def test_an_empty_table_only_lacks_rows(stays):
    rules = [q.Unique.on("ward"), q.NotNull.on("ward"), q.Range.of("minutes", 0), q.RowCountMin.of(2)]
    assert [r.failure_count for r in q.evaluate(stays.limit(0), rules, "stays").collect()] == [0, 0, 0, 2]


def test_the_gate_names_every_failure_and_may_let_them_pass(stays):
    rules = [q.NotNull.on("minutes"), q.RowCountMin.of(1), q.Range.of("minutes", maximum=240)]
    with pytest.raises(q.QualityGateError, match="stays") as halted:
        q.gate(stays, rules, "stays")
    assert halted.value.failures == q.gate(stays, rules, "stays", halt=False) == [("not_null[minutes]", 1), ("range[minutes]", 1)]


def test_repeated_values_of_several_keys(stays):
    found = q.duplicate_groups(stays, {"ward": ["ward"], "place": ["ward", "bed"], "time": ["minutes"]}).collect()
    assert {r.name: r.duplicate_groups for r in found} == {"ward": 1, "place": 2, "time": 0}


def test_orphans_have_a_key_without_a_parent(stays):
    parents = stays.where("ward = 'b'").union(stays.where("ward is null"))
    assert sorted(r.minutes or 0 for r in q.orphans(stays, "ward", parents, "ward").collect()) == [-1.0, 0, 12.5, 90.0]
