"""Hash keys for dimensions and content fingerprints for records."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardlake.functions.text import _col

# Text standing in for a null field inside a surrogate key, as the warehouse's
# key macro writes it, and the separator between fields.
SURROGATE_NULL = "_dbt_utils_surrogate_key_null_"
SURROGATE_SEPARATOR = "-"


def md5_text(c: Column | str) -> Column:
    """Lower-case hex MD5 of a text column."""
    return F.md5(_col(c).cast("string"))


def surrogate_key(*cols: Column | str) -> Column:
    """MD5 of the fields as text joined by ``-``, a null field written as a fixed token.

    One field gives the MD5 of its text, so ``surrogate_key('ccn')`` equals
    ``md5(ccn)`` and the key of (2026, 'ed_annual') is the MD5 of '2026-ed_annual'.
    """
    parts = [F.coalesce(_col(c).cast("string"), F.lit(SURROGATE_NULL)) for c in cols]
    return F.md5(F.concat_ws(SURROGATE_SEPARATOR, *parts))


def fingerprint(*cols: Column | str) -> Column:
    """SHA-256 of a record as canonical JSON: fields in the given order, nulls written out.

    Equal records give equal digests whatever the partitioning or row order,
    because the digest is a pure function of the field values.
    """
    record = F.struct(*[_col(c) for c in cols])
    return F.sha2(F.to_json(record, {"ignoreNullFields": "false"}), 256)
