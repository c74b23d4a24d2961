"""Date parsing of the exports' US-style dates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardlake.functions.text import _col

US_DATE = "MM/dd/yyyy"
ISO_DATE = "yyyy-MM-dd"


def parse_us_date(c: Column | str) -> Column:
    """Parse ``MM/dd/yyyy`` text; empty, null or unparseable text gives null."""
    return F.try_to_date(_col(c), US_DATE)


def iso_text(c: Column | str) -> Column:
    """A date as ISO ``yyyy-MM-dd`` text."""
    return F.date_format(_col(c), ISO_DATE)
