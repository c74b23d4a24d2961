"""How far the word use of each source departs from that of the other sources in its language.

Every source gives each kept term a share of its words, smoothed by one
occurrence.  The divergence of two sources is the sum, over all terms, of the
squared difference of shares relative to the second's.  A share depends on a
term's count alone, so terms with the same two counts contribute the same.  The
terms are numbered, and for each source and count an index holds bitmaps with a
bit for every term that occurs so often.  ANDing a bitmap of one source with one
of another and counting the bits gives the number of terms with that pair of
counts, which is multiplied by their contribution.

Terms that a source lacks are never listed.  All terms are first taken as
missing in the other source, which needs only the number of terms per count, and
each cell of terms that both have then adds what it contributes beyond that.

Terms are numbered by frequency, so that the terms of one bitmap have similar
counts and few bitmaps exist for each.

All sums are exact whole numbers.

Defined results: null texts, languages and sources read as empty ones.  A source
without terms has a share for each term like any other.  A language that keeps
no term has divergences of zero.  Repeated rows count as documents of their own.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardlake.llm.text import as_bytes, slices
from wardlake.session import run_folder

# Lower-cases A-Z, keeps a-z and every non-ASCII byte, and turns the rest into spaces.
LETTERS = bytes(b if b > 127 or chr(b).isalpha() else 32 for b in bytes(range(256)).lower())
# A term must occur in so many documents of a language.
MIN_DOCUMENTS = 3
# Shares are whole parts of this number.
UNIT = 1_000_000_000
# Terms reported for each source.
TERM_RANKS = 200
# Distinct terms that a task counts before it hands them over.
HELD = 400_000
# Parts that the sources of a language are dealt to where all of them meet all counts.
SALTS = 16


def term_counts(documents: DataFrame, text: str = "text", lang: str = "lang", source: str = "source") -> DataFrame:
    """Occurrences and documents of every term in each (lang, source); a row without a term stands for the group itself."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words: dict[tuple[str, str], Counter] = {}
        found: dict[tuple[str, str], Counter] = {}

        def results() -> Iterator[pd.DataFrame]:
            for group, counts in words.items():
                own = found[group]
                yield pd.DataFrame({"lang": group[0], "source": group[1], "term": [None, *counts], "n": [0, *counts.values()], "docs": [0, *map(own.__getitem__, counts)]})
            words.clear()
            found.clear()

        held = 0
        for batch in batches:
            for a, b, data in zip(batch["lang"], batch["source"], batch["data"], strict=True):
                own, docs = words.setdefault((a, b), Counter()), found.setdefault((a, b), Counter())
                before, seen = len(own), set()
                for piece in slices(data):
                    terms = piece.translate(LETTERS).split()
                    own.update(terms)
                    seen.update(terms)
                docs.update(seen)
                held += len(own) - before
                if held > HELD:
                    yield from results()
                    held = 0
        yield from results()

    named = [F.coalesce(F.col(c), F.lit("")).alias(name) for c, name in ((lang, "lang"), (source, "source"))]
    counted = documents.select(*named, as_bytes(text).alias("data")).mapInPandas(count, "lang string, source string, term binary, n long, docs long")
    sums = counted.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    return sums.withColumn("term", F.col("term").cast("string"))


def share(n: Column, total: Column, terms: Column) -> Column:
    """The smoothed share of a term that occurs n times among ``total`` words."""
    wide = (n.cast("decimal(20,0)") + 1) * F.lit(UNIT).cast("decimal(10,0)")
    # div() keeps whole numbers exact at any size.
    return F.call_function("div", wide, total.cast("decimal(20,0)") + terms.cast("decimal(20,0)")) + 1


def departure(p: Column, q: Column) -> Column:
    """What a term contributes whose shares are p and q; the square stays below the largest 64-bit number."""
    return F.call_function("div", (p - q) * (p - q), q)


def divergences(documents: DataFrame, text: str = "text", lang: str = "lang", source: str = "source") -> DataFrame:
    """For each source, all others of its language and its most telling terms: (lang, source, part, item, value, rank)."""
    spark = documents.sparkSession

    def stored(table: DataFrame) -> DataFrame:
        folder = run_folder(spark, "divergence")
        table.write.parquet(folder)
        return spark.read.parquet(folder)

    counts = stored(term_counts(documents, text, lang, source))
    kept = counts.where("term is not null").groupBy("lang", "term").agg(F.sum("n").alias("lang_n"), F.sum("docs").alias("docs")).where(F.col("docs") >= MIN_DOCUMENTS)
    # Numbered by frequency within each language; stored, since numbers could differ each time.
    terms = stored(kept.drop("docs").repartitionByRange("lang", "lang_n", "term").sortWithinPartitions("lang", "lang_n", "term").withColumn("id", F.monotonically_increasing_id()))
    occurring = stored(counts.drop("docs").join(terms, ["lang", "term"]))

    totals = terms.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("lang_n").alias("lang_total"))
    sums = occurring.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = counts.where("term is null").select("lang", "source").join(totals, "lang", "left").join(sums, ["lang", "source"], "left").na.fill(0, ["terms", "lang_total", "total"])
    # A language without terms has no shares; any number will do.
    groups = stored(groups.withColumn("none", F.when(F.col("terms") > 0, share(F.lit(0), F.col("total"), F.col("terms"))).otherwise(1)))

    found = _telling_terms(occurring, groups).unionByName(_pairs(occurring, groups))
    ranked = found.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")))
    return ranked.select("lang", "source", "part", "item", "value", "rank")


def _telling_terms(occurring: DataFrame, groups: DataFrame) -> DataFrame:
    """The terms that a source uses more than its language does, as far as ranks go."""
    p, q = share(F.col("n"), F.col("total"), F.col("terms")), share(F.col("lang_n"), F.col("lang_total"), F.col("terms"))
    shares = occurring.join(groups, ["lang", "source"]).select("lang", "source", F.col("term").alias("item"), p.alias("p"), q.alias("q")).where("p > q")
    valued = shares.select("lang", "source", F.lit("term").alias("part"), "item", departure(F.col("p"), F.col("q")).alias("value"))
    place = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    return valued.withColumn("place", place).where(F.col("place") <= TERM_RANKS).drop("place")


def _each_way(pairs: DataFrame) -> DataFrame:
    """Two rows for every pair of sources: (lang, source, item, value)."""
    ways = [F.struct(F.col(f"{x}_source").alias("source"), F.col(f"{y}_source").alias("item"), F.col(x + y).alias("value")) for x, y in ("ab", "ba")]
    return pairs.select("lang", F.inline(F.array(*ways)))


def _pairs(occurring: DataFrame, groups: DataFrame) -> DataFrame:
    """The divergence of each source from every other one of its language."""
    def side(name: str, *columns: str) -> list[Column]:
        return [F.col(c).alias(f"{name}_{c}") for c in columns]

    shares = occurring.join(groups, ["lang", "source"]).withColumn("p", share(F.col("n"), F.col("total"), F.col("terms")))
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), (F.col("id") % 64).cast("int"))
    word = F.call_function("div", F.col("id"), F.lit(64)).alias("word")
    bitmaps = shares.groupBy("lang", word, "source", "n", "p", "none").agg(F.bit_or(bit).alias("bits"))

    # Terms that both sources have: those of each pair of counts, times what they add to a term that the other lacks.
    a, b = (bitmaps.select("lang", "word", *side(name, "source", "p", "none", "bits")) for name in "ab")
    both = F.col("a_bits").bitwiseAND(F.col("b_bits"))
    cells = a.join(b, ["lang", "word"]).where((F.col("a_source") < F.col("b_source")) & (both != 0))

    def beyond(x: str, y: str) -> Column:
        p, q, p0, q0 = (F.col(c) for c in (f"{x}_p", f"{y}_p", f"{x}_none", f"{y}_none"))
        return F.sum(F.bit_count(both) * (departure(p, q) - departure(p, q0) - departure(p0, q) + departure(p0, q0)))

    shared = cells.groupBy("lang", "a_source", "b_source").agg(beyond("a", "b").alias("ab"), beyond("b", "a").alias("ba"))

    # All other terms: each count of one source meets every other source once, as if that lacked the term.
    salt = F.pmod(F.xxhash64("source", "p"), F.lit(SALTS)).alias("salt")
    levels = shares.groupBy("lang", "source", "p", "none").agg(F.count("*").alias("n")).select("lang", salt, *side("a", "source", "p", "none", "n"))
    others = groups.select("lang", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt"), *side("b", "source", "none"))
    alone = levels.join(others, ["lang", "salt"]).where("a_source <> b_source")
    p, p0, q0 = F.col("a_p"), F.col("a_none"), F.col("b_none")
    alone = alone.groupBy("lang", "a_source", "b_source").agg(
        F.sum(F.col("a_n") * (departure(p, q0) - departure(p0, q0))).alias("ab"), F.sum(F.col("a_n") * (departure(q0, p) - departure(q0, p0))).alias("ba")
    )

    mine = groups.withColumn("salt", F.pmod(F.xxhash64("source"), F.lit(SALTS))).select("lang", "salt", "terms", *side("a", "source", "none"))
    least = mine.join(others, ["lang", "salt"]).where("a_source <> b_source")
    least = least.select("lang", F.col("a_source").alias("source"), F.col("b_source").alias("item"), (F.col("terms") * departure(p0, q0)).alias("value"))
    summed = least.unionByName(_each_way(alone)).unionByName(_each_way(shared)).groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    return summed.select("lang", "source", F.lit("pair").alias("part"), "item", "value")
