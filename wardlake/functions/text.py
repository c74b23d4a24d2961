"""String cleaning: whitespace, zero padding of ids and ZIP codes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters treated as surrounding whitespace: space, tab, line feed, carriage
# return, vertical tab, form feed and no-break space.
WHITESPACE = " \t\n\r\x0b\x0c\u00a0"

CCN_WIDTH = 6
ZIP_WIDTH = 5


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove surrounding whitespace; null stays null."""
    return F.btrim(_col(c), F.lit(WHITESPACE))


def empty_to_null(c: Column | str) -> Column:
    """Empty text becomes null."""
    c = _col(c)
    return F.when(c != F.lit(""), c)


def pad_key(c: Column | str, width: int = CCN_WIDTH) -> Column:
    """Strip an id and left-pad it with zeros to ``width``; longer ids are never cut.

    ``lpad`` alone would truncate a 7-character id and merge it with another
    hospital, so padding only applies to shorter values.
    """
    s = strip_ws(c)
    return F.when(F.length(s) < width, F.lpad(s, width, "0")).otherwise(s)


def fit_zip(c: Column | str, width: int = ZIP_WIDTH) -> Column:
    """Strip a ZIP code, left-pad it with zeros to 5, or keep its first 5 characters."""
    s = strip_ws(c)
    return F.when(F.length(s) < width, F.lpad(s, width, "0")).otherwise(F.substring(s, 1, width))
