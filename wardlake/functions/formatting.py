"""Text forms of numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def shortest_decimal(value: Column) -> Column:
    """A double as the shortest plain decimal text that reads back to it, e.g. '6.0', '12.25', '0.00001'.

    Never uses an exponent and always keeps one fractional digit; null and NaN
    give null.
    """
    text = value.cast("string")
    power = F.regexp_extract(text, r"E(-?\d+)$", 1).try_cast("int")
    digits = F.regexp_replace(F.regexp_replace(F.regexp_extract(text, r"^-?([\d.]+)E", 1), r"\.", ""), r"(?<=\d)0+$", "")
    small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -power - 1), digits)
    whole = F.rpad(digits, F.greatest(power + 1, F.length(digits)), "0")
    rest = F.substring(whole, power + 2, F.length(whole))
    large = F.concat(F.substring(whole, F.lit(1), power + 1), F.lit("."), F.when(rest == "", "0").otherwise(rest))
    sign = F.when(value < 0, "-").otherwise("")
    return F.when(F.isnan(value), None).when(power.isNull(), text).when(power < 0, F.concat(sign, small)).otherwise(F.concat(sign, large))
