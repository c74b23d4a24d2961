"""Word use of sources against a direct sum over all terms."""

import random
import re
from collections import Counter, defaultdict

from wardlake.llm import divergence

WORD = re.compile("[^\x00-\x40\x5b-\x60\x7b-\x7f]+")
LOWER = {c: c + 32 for c in range(65, 91)}
SCHEMA = "text string, lang string, source string, value int"


def direct(rows):
    counts, documents = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source, _ in rows:
        words = WORD.findall((text or "").translate(LOWER))
        counts[lang or "", source or ""].update(words)
        documents[lang or ""].update(set(words))

    def shares(own, kept):
        total = sum(own[t] for t in kept) + len(kept)
        return {t: 1 + 10**9 * (own[t] + 1) // total for t in kept}

    def ranked(lang, source, part, values):
        order = sorted(values, key=lambda v: (-v[1], v[0].encode()))
        return {(lang, source, part, item, value, i + 1) for i, (item, value) in enumerate(order)}

    found = set()
    for lang in documents:
        kept = [t for t, n in documents[lang].items() if n >= 3]
        sources = {s: shares(own, kept) for (l, s), own in counts.items() if l == lang}
        whole = shares(sum((own for (l, _), own in counts.items() if l == lang), Counter()), kept)
        for source, p in sources.items():
            others = [(s, sum((p[t] - q[t]) ** 2 // q[t] for t in kept)) for s, q in sources.items() if s != source]
            terms = [(t, (p[t] - whole[t]) ** 2 // whole[t]) for t in kept if counts[lang, source][t] and p[t] > whole[t]]
            found |= ranked(lang, source, "pair", others) | {r for r in ranked(lang, source, "term", terms) if r[5] <= 200}
    return found


def check(spark, rows):
    found = [tuple(r) for r in divergence.divergences(spark.createDataFrame(rows, SCHEMA)).collect()]
    assert len(found) == len(set(found)) and set(found) == direct(rows)


def test_equals_the_direct_sum(spark):
    pick = random.Random(5)
    words = [f"w{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(300)] + ["Été", "ÉTÉ", "the"]
    weights = [1 / (i + 1) for i in range(len(words))]
    # The last source holds a third of all rows.
    rows = [(" ".join(pick.choices(words, weights, k=pick.randint(0, 60))), pick.choice(["en", "fr"]), pick.choice(["a", "b", "c", "d", "d"]), 1) for _ in range(400)]
    check(spark, rows)


def test_odd_rows(spark):
    rows = [(None, None, None, 1), ("", "en", "empty", None), ("One one ONE 1one2", None, "x", 1), ("one", "", "x", 1), ("one", None, None, 1), ("rare", "en", "y", 1), ("same text", "de", "z", 1)] + [("same text", "de", "z", 1)] * 3
    check(spark, rows)


def test_empty_table(spark):
    assert divergence.divergences(spark.createDataFrame([], SCHEMA)).count() == 0


def test_counts_are_handed_over_in_parts(spark, monkeypatch):
    monkeypatch.setattr(divergence, "HELD", 2)
    check(spark, [(f"alpha beta gamma {w}", "en", s, 1) for w in ("delta", "omega") for s in "abc"])
