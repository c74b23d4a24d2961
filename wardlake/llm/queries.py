"""Jobs over whole tables: each reads a folder of Parquet tables and returns one table of results."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlake.llm import bpe, credentials, decontamination, divergence, hard_negatives, language, lattice, ngram_join, packing, quality, topk, toxicity, warc
from wardlake.llm.text import fold
from wardlake.session import run_folder
from wardlake.sources.tables import read_table

VOCABULARY = "byte_bpe_50k.tiktoken"
PIECES = "piece_bpe_32k.model"


def _is_fold(key: str, folds: int, number: int):
    return F.coalesce(fold(key, folds) == number, F.lit(False))


def archive_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Write every page to WARC archives and read the records back."""
    folder = run_folder(spark, "archive")
    warc.write_archive(read_table(spark, root, "pages"), folder)
    return warc.read_archive(spark, folder)


def benchmark_overlap(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document stand in passages of benchmark items, and in which items."""
    marked = decontamination.mark(read_table(spark, root, "documents").select("doc_id", "text"), read_table(spark, root, "benchmark"))
    hits = F.col("hits")
    n_hit = decontamination.hit_words(hits)
    return marked.select(
        "doc_id",
        hits["n_words"].alias("n_words"),
        n_hit.alias("n_hit"),
        F.size(hits["items"]).cast("long").alias("n_items"),
        F.sha2(F.array_join(hits["items"], ",").cast("binary"), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
    )


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document; a fifth of the labels is held out."""
    documents, held_out = read_table(spark, root, "documents").select("doc_id", "text"), _is_fold("doc_id", 5, 0)
    model = toxicity.train(documents, read_table(spark, root, "labels").where(~held_out))
    scored = documents.select("doc_id", held_out.alias("held_out"), toxicity.toxicity("text", model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def document_language(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document; a fifth of the known languages is held out."""
    documents, held_out = read_table(spark, root, "documents").select("doc_id", "text", "lang"), _is_fold("doc_id", 5, 0)
    model = language.train(documents.where(~held_out))
    found = documents.select("doc_id", held_out.alias("held_out"), language.language("text", model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))


def token_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Encode every document to token ids and decode them again."""
    ranks = bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    documents = read_table(spark, root, "documents")
    ids = documents.select("doc_id", bpe.encode("text", ranks).alias("ids"))
    return ids.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(bpe.decode("ids", ranks), 256).alias("decoded_sha256"),
    )


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document; a quarter of the labels is held out."""
    documents, held_out = read_table(spark, root, "documents").select("doc_id", "text"), _is_fold("doc_id", 4, 2)
    model = quality.train(documents, read_table(spark, root, "labels").where(~held_out))
    scored = documents.select("doc_id", held_out.alias("held_out"), quality.quality("text", model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= quality.PASS_MARK).cast("int"))


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in every document, with digests of their places."""
    found = read_table(spark, root, "documents").select("doc_id", credentials.secrets("text").alias("spans"))

    def count(kind: str):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")

    def places(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    return found.select(
        "doc_id",
        count("assign").alias("n_assign"),
        count("access").alias("n_access"),
        count("hex").alias("n_hex"),
        F.sha2(places(F.filter("spans", lambda s: s["kind"] != "guess")).cast("binary"), 256).alias("base_sha256"),
        places(F.col("spans")).alias("spans"),
    )


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the group of near duplicates that it belongs to."""
    return ngram_join.near_duplicates(read_table(spark, root, "documents"))


def document_likelihood(spark: SparkSession, root: str) -> DataFrame:
    """Log-probability of every document; a fifth of the documents is held out from learning."""
    pieces = lattice.read_pieces(os.path.join(os.environ["TOKENIZER_DIR"], PIECES))
    held_out = _is_fold("doc_id", 5, 1)
    scored = lattice.score(read_table(spark, root, "documents"), ~held_out, pieces)
    return scored.select("doc_id", (~F.col("learn")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score", "pieces_score")


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five vectors with the largest inner product for every fiftieth vector."""
    vectors = read_table(spark, root, "embeddings")
    return topk.top_k(vectors, vectors.where("vec_id % 50 = 0"))


def misleading_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Hard negatives of every hundredth vector, with every seventh label wrong as in noisy data."""
    wrong = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vectors = read_table(spark, root, "embeddings").withColumn("label", wrong)
    return hard_negatives.hard_negatives(vectors, vectors.where("vec_id % 100 = 0"))


def source_divergence(spark: SparkSession, root: str) -> DataFrame:
    """How far the word use of each source departs from that of others in its language, and by which terms."""
    return divergence.divergences(read_table(spark, root, "documents"))


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's pieces of at most 1024 tokens, packed into few sequences."""
    ranks = bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    return packing.pack(read_table(spark, root, "documents"), ranks)
