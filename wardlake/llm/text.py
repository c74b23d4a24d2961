"""Small text helpers shared by the operators of this package."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Longest piece of a text that is split into words at once, in bytes.
SLICE_BYTES = 1 << 22

# Lower-cases A-Z, keeps a-z, 0-9 and every non-ASCII byte, and turns the rest into spaces.
ALNUM = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())


def slices(data: bytes, size: int = SLICE_BYTES) -> Iterator[bytes]:
    """Cut a long text at spaces or line ends into pieces of about ``size`` bytes; no word is split."""
    start = 0
    while len(data) - start > size:
        cut = max(data.rfind(c, start + 1, start + size) for c in (b" ", b"\n"))
        if cut < 0:  # one word is longer than a piece
            cut = min((i for c in (b" ", b"\n") if (i := data.find(c, start + size)) >= 0), default=len(data))
        yield data[start:cut]
        start = cut
    yield data[start:]


def few_rows(batches: Iterator[pd.DataFrame], rows: int = 500) -> Iterator[pd.DataFrame]:
    """The same rows in small batches, so that what is made of one takes little memory."""
    for batch in batches:
        for start in range(0, len(batch), rows):
            yield batch[start : start + rows]


@contextmanager
def small_batches(spark: SparkSession, rows: int = 1_000, size: str = "8m") -> Iterator[None]:
    """Jobs run in this block hand few rows and bytes to Python at once: for rows that hold whole texts or sets."""
    prefix = "spark.sql.execution.arrow."
    limits = {f"{prefix}maxRecordsPerBatch": str(rows), f"{prefix}maxBytesPerBatch": size}
    before = {setting: spark.conf.get(setting) for setting in limits}
    try:
        for setting, limit in limits.items():
            spark.conf.set(setting, limit)
        yield
    finally:
        for setting, value in before.items():
            spark.conf.set(setting, value)


def as_bytes(text: Column | str) -> Column:
    """The UTF-8 bytes of a text column; null reads as empty."""
    column = F.col(text) if isinstance(text, str) else text
    return F.coalesce(column, F.lit("")).cast("binary")


def fold(key: str, folds: int) -> Column:
    """A stable fold number of a row from its key; null keys have none."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % folds


def bounded_sample(rows: DataFrame, key: str, n: int) -> DataFrame:
    """At most ``n`` rows, the same ones for the same keys: those whose hashed key is smallest."""
    return rows.orderBy(F.xxhash64(key), key).limit(n)
