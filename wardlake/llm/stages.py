"""Stages of the corpus pipeline: each takes the documents so far and returns those it keeps, cleaned.

All stages keep every column they are given, whatever its name.  An empty table stays empty.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlake.llm import bpe, credentials, decontamination, language, ngram_join
from wardlake.llm.queries import VOCABULARY
from wardlake.session import run_folder
from wardlake.sources.tables import read_table


def unused(docs: DataFrame, name: str) -> str:
    """``name``, or the first longer one that no column of ``docs`` has."""
    taken = {c.lower() for c in docs.columns}
    while name in taken:
        name += "_"
    return name


def known_language(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep documents in a recognisable language: null texts and those without a letter go.

    If no document names its language, there is nothing to recognise one by, and
    every text with a letter stays.
    """
    model = language.train(docs.where(F.col("lang") != language.UNKNOWN))
    if not model.families.classes:
        return docs.where(language.has_letter("text"))
    found = unused(docs, "found")
    return docs.withColumn(found, language.language("text", model)).where(F.col(found)["lang"] != language.UNKNOWN).drop(found)


def one_of_each_group(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one row of every group of near duplicates: the one with the smallest id, or any if none has an id.

    Each row counts for itself, also if it repeats an id.  Texts without words
    are in no group and all stay.
    """
    repeated = docs.groupBy("doc_id").count().where("doc_id is null or count > 1")
    if repeated.isEmpty():  # ids tell rows apart, and a group is named by its smallest one
        others = ngram_join.near_duplicates(docs).where("doc_id <> component_id").select("doc_id").checkpoint(eager=True)
        return ngram_join.without_keys(docs, others, "doc_id")
    folder, row = run_folder(spark, "numbered"), unused(docs, "row")
    # Stored, since the numbers could differ each time the rows are read.
    docs.withColumn(row, F.monotonically_increasing_id()).write.parquet(folder)
    rows = spark.read.parquet(folder)
    groups = ngram_join.near_duplicates(rows, row).join(rows.select(row, F.col("doc_id").alias("id")), row)
    first = F.min(F.struct(F.col("id").isNull(), "id", F.col(row).alias("row"))).alias("first")
    kept = groups.groupBy("component_id").agg(first).select(F.col("first.row").alias(row))
    return rows.join(kept, row, "left_semi").select(docs.columns)


def without_benchmark_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    hits = unused(docs, "hits")
    marked = decontamination.mark(docs, read_table(spark, root, "benchmark"), into=hits)
    return marked.where(F.size(F.col(hits)["spans"]) == 0).drop(hits)


def masked_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Mask every secret; ``n_chars`` follows the new text."""
    masked = unused(docs, "masked")
    clean = docs.withColumn(masked, credentials.without_secrets("text"))
    new = {"text": F.col(masked), "n_chars": F.length(masked).cast("long")}
    return clean.select(*[new.get(c, F.col(c)).alias(c) for c in docs.columns])


def token_ids(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Add the token ids of every text."""
    ranks = bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    return docs.withColumn(unused(docs, "token_ids"), bpe.encode("text", ranks))
