"""Secret scans: fixed patterns, and guess costs of values that stand where credentials stand.

The patterns find assigned secrets, access keys and long hexadecimal runs.  The
second part looks at every value after a credential word, such as ``pwd:``, and
asks how many guesses it would take: dynamic programming finds the cheapest way
to cut the value into words, dates, repeats, keyboard walks and characters
tried by brute force.  A costly value is a secret; ``pin: 1234`` or
``auth: required`` is not.

Defined results: null and empty texts hold no secrets.  Places are counted in
code points, ends are exclusive.  Repeated rows are treated alike.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from math import log10

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from wardlake.llm.text import as_bytes

KINDS = ("assign", "access", "hex", "guess")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"[0-9a-f]{32,}")
# An underscore may stand before the word, as in DB_PWD; a letter or digit may not.
CONTEXT = re.compile(
    r"""(?<![A-Za-z0-9])(?:pass(?:word|wd|phrase|code)?|pwd|pin|secret|token|credentials?|auth|bearer|(?:api|private|access|secret)[_-]?key)["']?\x20*[:=]\x20*["']?([^\s"'<>,;]{6,})""",
    re.IGNORECASE | re.ASCII,
)
# Values that take at least 10 to this power guesses are secrets.
MIN_GUESSES = 10.0
# Words that people build passwords from, most common first.
COMMON = (
    "password love admin welcome monkey dragon master login hello secret summer winter spring autumn football baseball "
    "princess sunshine shadow superman batman freedom whatever letmein changeme default example test user guest root "
    "private access token value string required optional none null true false"
).split()
RANKS = {word: rank for rank, word in enumerate(COMMON, 1)}
ROWS = ("1234567890", "qwertyuiop", "asdfghjkl", "zxcvbnm", "abcdefghijklmnopqrstuvwxyz")
NEXT = {a + b for row in ROWS for line in (row, row[::-1]) for a, b in zip(line, line[1:])}
DATE = re.compile(r"(?:19|20)\d\d(?:[-/.]?(?:0\d|1[0-2])(?:[-/.]?[0-3]\d)?)?|[0-3]?\d[-/.][01]?\d[-/.](?:19|20)?\d\d|[0-3]\d[01]\d(?:19|20)\d\d")
# A run of letters in one case that reads like a word, priced as a pick from a large dictionary.
WORDLIKE = re.compile(r"(?:[a-z]{4,}|[A-Z]{4,}|[A-Z][a-z]{3,})(?![A-Za-z])")
LONGEST_UNIT = 4
DICTIONARY = 5.0
LONGEST_WORD = max(map(len, COMMON))
INITIALS = {word[0] for word in COMMON}


def _single(c: str) -> float:
    """Guesses for one character by brute force, as a power of ten."""
    return 1.0 if c.isdigit() else 1.42 if c.isalpha() and c.isascii() else 1.52 if c.isascii() else 3.0


def _wordlike(word: str) -> bool:
    vowels = sum(c in "aeiouy" for c in word.lower())
    return 0.2 <= vowels / len(word) <= 0.7 and not re.search(r"[^aeiouy]{5}", word.lower())


def _run_ends(value: str) -> list[int]:
    """For each place, the end of the keyboard walk that begins there."""
    ends = [len(value)] * len(value)
    for i in range(len(value) - 2, -1, -1):
        ends[i] = ends[i + 1] if value[i : i + 2] in NEXT else i + 1
    return ends


def _repeats(value: str) -> list[tuple[int, int]]:
    """For each place, the shortest unit of up to four characters that repeats from there on, and how often (0, 0: none)."""
    found = [(0, 0)] * len(value)
    for unit in range(LONGEST_UNIT, 0, -1):
        same = 0  # characters from here on that equal the one a unit later
        for i in range(len(value) - unit - 1, -1, -1):
            same = same + 1 if value[i] == value[i + unit] else 0
            if same >= unit:
                found[i] = (unit, same // unit + 1)
    return found


def guesses(value: str) -> float:
    """The fewest guesses that reach the value, as a power of ten, over all ways to cut it up.

    Takes time in proportion to the value's length.
    """
    n, low = len(value), value.lower()
    walks, repeats = _run_ends(low), _repeats(value)
    cost = [0.0] + [float("inf")] * n
    for i in range(n):
        here = cost[i]
        cost[i + 1] = min(cost[i + 1], here + _single(value[i]))
        if low[i] in INITIALS:
            for end in range(i + 3, min(i + LONGEST_WORD, n) + 1):
                if rank := RANKS.get(low[i:end]):
                    cost[end] = min(cost[end], here + log10(2 * rank) + (value[i:end] != low[i:end]) * 0.3)
        if (i == 0 or not value[i - 1].isalpha()) and (m := WORDLIKE.match(value, i)) and _wordlike(m[0]):
            cost[m.end()] = min(cost[m.end()], here + DICTIONARY)
        if value[i].isdecimal() and (m := DATE.match(value, i)):
            cost[m.end()] = min(cost[m.end()], here + (2.1 if len(m[0]) == 4 else 4.6))
        unit, times = repeats[i]
        if times:
            end = i + unit * times
            cost[end] = min(cost[end], here + sum(map(_single, value[i : i + unit])) + log10(times))
        if (i == 0 or value[i] != value[i - 1]) and (end := walks[i]) - i >= 3:
            cost[end] = min(cost[end], here + log10(40 * (end - i)))
    return cost[n]


def find(text: str) -> list[tuple[str, int, int]]:
    """Kind, start and end of every secret, by start, then by kind as listed in KINDS."""
    found = [("assign", m.start(), m.end()) for m in ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 8]
    found += [("access", m.start(), m.end()) for m in ACCESS.finditer(text)] if "AKIA" in text else []
    found += [("hex", m.start(), m.end()) for m in HEX.finditer(text)]
    known = [(a, b) for _, a, b in found]
    for m in CONTEXT.finditer(text) if ":" in text or "=" in text else ():
        a, b = m.span(1)
        if not any(x <= a and b <= y for x, y in known) and guesses(text[a:b]) >= MIN_GUESSES:
            found.append(("guess", a, b))
    return sorted(found, key=lambda x: (x[1], KINDS.index(x[0]), x[2]))


def redact(text: str, mask: str = "[secret]") -> str:
    """The text with every secret replaced; overlapping ones become one mask."""
    out, at = [], 0
    for _, a, b in sorted(find(text), key=lambda x: (x[1], x[2])):
        if a >= at:
            out += [text[at:a], mask]
        at = max(at, b)
    return "".join([*out, text[at:]])


def secrets(text: Column | str) -> Column:
    """A column with kind, start and end of every secret in each whole text."""

    @F.pandas_udf("array<struct<kind:string,start:int,end:int>>")
    def spans(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield batch.map(lambda data: [{"kind": k, "start": a, "end": b} for k, a, b in find(data.decode("utf-8", "replace"))])

    return spans(as_bytes(text))


def without_secrets(text: Column | str) -> Column:
    """A column with each whole text, its secrets masked; null stays null."""

    @F.pandas_udf("string")
    def clean(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield batch.map(lambda t: None if t is None else redact(t))

    return clean(text)
