"""Changes between stored builds, found by digests of blocks."""

import pytest
from pyspark.sql import functions as F

from wardlake.plans import retrieval

FIELDS = [c for c in retrieval.PROFILE_FIELDS if c != "ccn"]


def profiles(spark, n: int):
    """Made-up profiles that differ in their id alone."""
    measures = F.array(F.struct(F.lit("OP_18b").alias("measure_id"), F.lit(None).cast("double").alias("reported_value")))
    return spark.range(n).select(F.lpad(F.col("id").cast("string"), 6, "0").alias("ccn"), *[F.lit(None).cast("string").alias(c) for c in FIELDS], measures.alias("measures"))


@pytest.fixture(scope="module")
def before(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("before"))
    retrieval.store_fingerprints(profiles(spark, 1000), folder)
    return folder


def test_only_blocks_that_differ_are_read(spark, before, tmp_path):
    value = F.lit(120.0)
    other = F.array(F.struct(F.lit("OP_18b").alias("measure_id"), value.alias("reported_value")))
    now = profiles(spark, 1001).where("ccn <> '000007'").withColumn("measures", F.when(F.col("ccn") == "000500", other).otherwise(F.col("measures")))
    retrieval.store_fingerprints(now.repartition(5, "ccn"), str(tmp_path))
    blocks = retrieval.differing_blocks(spark, str(tmp_path), before)
    assert 1 <= len(blocks) <= 3
    found = retrieval.stored_changes(spark, str(tmp_path), before)
    assert sorted(map(tuple, found.collect())) == [("000007", "removed"), ("000500", "changed"), ("001000", "added")]
    scans = [line for line in found._jdf.queryExecution().toString().splitlines() if "PartitionFilters: [block#" in line]
    assert len(scans) >= 2 and all(f"IN ({','.join(map(str, blocks))})" in s for s in scans)


def test_equal_builds_have_no_changes(spark, before, tmp_path):
    retrieval.store_fingerprints(profiles(spark, 1000).orderBy(F.desc("ccn")), str(tmp_path))
    assert retrieval.differing_blocks(spark, str(tmp_path), before) == []
    assert retrieval.stored_changes(spark, str(tmp_path), before).isEmpty()
