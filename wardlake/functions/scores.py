"""Meaning of the exports' score text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardlake.functions.text import _col

# Score text that means "no value was reported".
UNAVAILABLE_SCORES = ("Not Available", "N/A", "")


def score_available(c: Column | str) -> Column:
    """True unless the score is null or exactly one of the unavailable markers."""
    c = _col(c)
    return c.isNotNull() & ~c.isin(*UNAVAILABLE_SCORES)
