"""The corpus pipeline from end to end, and the jobs over whole tables, on small made-up tables."""

import hashlib
import random
import zlib

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from wardlake.llm import queries

SPEECH = {"en": "the house and river with stone under cloud they walk", "fr": "la maison et le fleuve avec pierre sous nuage ils marchent"}
OWN = ("row", "_row", "found", "hits", "masked", "token_ids")


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    rng, folder = random.Random(9), str(tmp_path_factory.mktemp("corpus"))
    texts = [(" ".join(rng.choices(SPEECH[lang].split(), k=30)) + f" {i}", lang) for i, lang in enumerate(["en", "fr"] * 60)]
    passage = "a question of the benchmark that no document should ever hold in full"
    texts += [(texts[0][0], "en"), (f"{texts[1][0]} {passage}", "fr"), ("12 34", None), (None, None)]
    texts += [("the house and pwd = xK9#vQ2$mZ7 under the cloud", "en")]  # a secret made up for the test
    rows = [(i, text, lang, f"s{i % 3}", len(text or ""), *[i] * len(OWN)) for i, (text, lang) in enumerate(texts)]
    tables = {
        "documents": (rows, "doc_id long, text string, lang string, source string, n_chars long, " + ", ".join(f"{c} int" for c in OWN)),
        "benchmark": ([("q1", passage), ("q2", None)], "item_id string, text string"),
        "labels": ([(i, i % 2, (i // 2) % 2) for i in range(120)], "doc_id long, quality int, toxic int"),
        "embeddings": ([(i, [float(i), 1.0], i % 3) for i in range(101)], "vec_id long, embedding array<float>, label int"),
    }
    for name, (table, schema) in tables.items():
        spark.createDataFrame(table, schema).coalesce(2).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_all_stages_in_order(spark, root):
    kept = corpus_pipeline.run(spark, root)
    assert set(spark.read.parquet(f"{root}/documents.parquet").columns) < set(kept.columns)
    rows = {r.doc_id: r for r in kept.collect()}
    # 120 repeats 0; 121 holds a passage, and 122 and 123 no letter.
    assert set(rows) == {*range(120), 124}
    assert all(r[c] == i for i, r in rows.items() for c in OWN)
    assert rows[124].text == "the house and pwd = [secret] under the cloud"
    assert rows[124].n_chars == len(rows[124].text) and len(rows[0][-1]) > 20


@pytest.mark.parametrize("job,folds,number", [(queries.document_toxicity, 5, 0), (queries.document_language, 5, 0), (queries.document_quality, 4, 2), (queries.document_likelihood, 5, 1)])
def test_held_out_rows(spark, root, job, folds, number):
    found = job(spark, root).collect()
    assert len(found) == 125
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % folds == number) for r in found)


def test_digests_of_tokens_and_places(spark, root):
    documents = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{root}/documents.parquet").collect()}
    tokens = queries.token_round_trip(spark, root).collect()
    assert {r.doc_id: r.decoded_sha256 for r in tokens} == {i: hashlib.sha256(t.encode()).hexdigest() for i, t in documents.items()}
    overlap = {r.doc_id: r for r in queries.benchmark_overlap(spark, root).collect()}
    assert [i for i, r in overlap.items() if r.contaminated] == [121] and overlap[121].n_hit == 13
    assert overlap[121].items_sha256 == hashlib.sha256(b"q1").hexdigest() and overlap[0].items_sha256 == hashlib.sha256(b"").hexdigest()


def test_queries_of_vectors(spark, root):
    nearest = queries.nearest_vectors(spark, root)
    assert {r.query_id for r in nearest.collect()} == {0, 50, 100} and nearest.count() == 15
    assert queries.misleading_vectors(spark, root).where(F.col("rank") > 10).isEmpty()
