"""Numeric parsing of text that only accepts plain decimal numbers.

Spark's own cast reads ``'NaN'``, ``'Infinity'`` and ``'1d'`` as numbers and
raises on junk under ANSI mode; these helpers return null for anything that is
not a plain decimal instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardlake.functions.text import strip_ws

# A plain decimal: optional sign, digits with an optional fraction, or a bare fraction.
PLAIN_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
# An integer, possibly written with a zero fraction such as 2024.0.
INTEGER_TEXT = r"^[+-]?[0-9]+(\.0*)?$"


def is_plain_decimal(c: Column | str) -> Column:
    """True when the stripped text is a plain decimal number."""
    return F.coalesce(strip_ws(c).rlike(PLAIN_DECIMAL), F.lit(False))


def plain_double(c: Column | str) -> Column:
    """The stripped text as a double when it is a plain decimal number, else null."""
    s = strip_ws(c)
    return F.when(s.rlike(PLAIN_DECIMAL), s.try_cast("double"))


def integer_text(c: Column | str, type_name: str = "bigint") -> Column:
    """The stripped text as an integer when it is one (``2024`` or ``2024.0``), else null."""
    s = strip_ws(c)
    return F.when(s.rlike(INTEGER_TEXT), F.regexp_extract(s, r"^([+-]?[0-9]+)", 1).try_cast(type_name))


def rounded_int(c: Column | str) -> Column:
    """A plain decimal rounded to the nearest integer, halves away from zero, as int."""
    return F.round(plain_double(c), 0).try_cast("int")
