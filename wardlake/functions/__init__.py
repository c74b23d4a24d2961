"""Column-expression helpers; every one stays inside Spark's code generation."""

from wardlake.functions.text import fit_zip, pad_key, strip_ws, empty_to_null
from wardlake.functions.numbers import plain_double, integer_text, rounded_int, is_plain_decimal
from wardlake.functions.dates import parse_us_date
from wardlake.functions.keys import surrogate_key, md5_text, fingerprint
from wardlake.functions.scores import score_available

__all__ = [
    "fit_zip",
    "pad_key",
    "strip_ws",
    "empty_to_null",
    "plain_double",
    "integer_text",
    "rounded_int",
    "is_plain_decimal",
    "parse_us_date",
    "surrogate_key",
    "md5_text",
    "fingerprint",
    "score_available",
]
