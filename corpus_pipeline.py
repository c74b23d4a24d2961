"""Cleaning a text corpus: each stage reads the documents that the one before it kept."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardlake.llm import stages
from wardlake.session import run_folder

STAGES = [
    ("language", stages.known_language),
    ("near-duplicates", stages.one_of_each_group),
    ("decontamination", stages.without_benchmark_passages),
    ("secrets", stages.masked_secrets),
    ("tokens", stages.token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents under ``sf_dir``; each result is stored before the next stage."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        folder = run_folder(spark, name)
        stage(spark, docs, sf_dir).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs
