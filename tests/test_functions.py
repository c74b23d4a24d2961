from pyspark.sql import functions as F

from wardlake.functions import (
    fit_zip,
    integer_text,
    pad_key,
    plain_double,
    rounded_int,
    score_available,
    surrogate_key,
)
from wardlake.functions.formatting import shortest_decimal


def one_col(spark, values, expr, type_name="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {type_name}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_ids_become_comparable_without_losing_characters(spark):
    padded = {"42": "000042", "\t0042\n": "000042", "05001F": "05001F", "9059999": "9059999", "00420042": "00420042", "": "000000", None: None}
    assert one_col(spark, list(padded), pad_key) == list(padded.values())


def test_fit_zip_pads_or_cuts(spark):
    got = one_col(spark, ["1234", "12345-6789", " 02134 ", None], fit_zip)
    assert got == ["01234", "12345", "02134", None]


def test_plain_double_rejects_what_spark_would_accept(spark):
    got = one_col(spark, ["12.5", " 7 ", "NaN", "1d", "Infinity", "1,204", "Not Available", "", ".5", None], plain_double)
    assert got == [12.5, 7.0, None, None, None, None, None, None, 0.5, None]


def test_integer_text_accepts_zero_fraction_only(spark):
    got = one_col(spark, ["2024", "2024.0", " 2016 ", "2024.5", "x", None], lambda c: integer_text(c))
    assert got == [2024, 2024, 2016, None, None, None]


def test_rounded_int_rounds_halves_away_from_zero(spark):
    got = one_col(spark, ["406.0", "406.5", "-2.5", "1,204", "Not Available", ""], rounded_int)
    assert got == [406, 407, -3, None, None, None]


def test_score_available_markers(spark):
    got = one_col(spark, ["218", "Not Available", "N/A", "", None, "high"], score_available)
    assert got == [True, False, False, False, False, True]


def test_surrogate_keys_match_published_examples(spark):
    df = spark.createDataFrame([("010001", 2026, "ed_annual")], "ccn string, fy int, domain string")
    r = df.select(surrogate_key("ccn").alias("a"), surrogate_key("fy", "domain").alias("b")).collect()[0]
    assert r["a"] == "efddc032eccbd28709d934adf351ca67"
    assert r["b"] == "ec2974bfc8e755cf0d9008618fc72c81"


def test_shortest_decimal_text(spark):
    got = one_col(spark, [6.0, 12.25, 0.00001, None, 6.634], shortest_decimal, "double")
    assert got == ["6.0", "12.25", "0.00001", None, "6.634"]
