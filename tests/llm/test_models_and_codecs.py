"""Models by held-out accuracy, codecs by round trips, scans by hand-made texts."""

import hashlib
import math
import os
import random
import time
import re
from itertools import combinations

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from wardlake.llm import bpe, credentials, language, lattice, quality, stages, toxicity, warc
from wardlake.session import run_folder


@pytest.fixture(scope="module")
def ranks():
    return bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


def test_archive_round_trip_with_the_magic_inside_payloads(spark):
    inner = "WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:99>\r\nContent-Length: 2\r\n\r\nhi\r\n\r\n"
    same = "é" * 600
    pages = [(1, "http://a b\r\n", "short"), (2, None, None), (3, "u", same), (7, "u", same), (5, "u", same), (8, "u", f"<p>{inner}{inner}</p>"), (9, "u", "WARC/1.1\r\n" * 3), (10, "u", ""), (-4, "u", "short")]
    folder = run_folder(spark, "test")
    warc.write_archive(spark.createDataFrame(pages, "page_id long, url string, html string").coalesce(2), folder, records_per_file=4)
    found = {r["page_id"]: tuple(r)[1:] for r in warc.read_archive(spark, folder).collect()}
    wanted = {}
    for key, _, html in pages:
        data = (html or "").encode()
        again = html == same and key != 7
        wanted[key] = (len(data), hashlib.sha1(data).hexdigest(), "revisit" if again else "response", 7 if again else None)
    assert found == wanted


def test_an_empty_archive(spark):
    folder = run_folder(spark, "test")
    warc.write_archive(spark.createDataFrame([], "page_id long, url string, html string"), folder)
    assert warc.read_archive(spark, folder).collect() == []


@pytest.mark.parametrize("span", [1, 3, 16])
def test_encoding_equals_the_library(ranks, monkeypatch, span):
    monkeypatch.setattr(bpe, "LEAF", 8)  # most matches are joined from halves
    monkeypatch.setattr(bpe, "PIECE", 50)
    monkeypatch.setattr(bpe, "SPAN", span)
    library = tiktoken.Encoding("own", pat_str=bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    rng = random.Random(4)
    texts = ["", "a" * 999, " " * 500, "<|endoftext|>", "it's 'RE\n\n  x", "   é\U0001f600" * 9]
    texts += ["".join(rng.choice(letters) for _ in range(rng.choice((5, 60, 400)))) for letters in ("ab", "a ", "the cat's 12", "ßé€\U0001f600 \n", "=-_") for _ in range(12)]
    assert [ids.tolist() for ids in bpe.BytePairs(ranks).encode(texts)] == [library.encode_ordinary(t) for t in texts]


def test_decoding_returns_the_bytes(spark, ranks):
    texts = [(1, "Straße 12 \U0001f600"), (2, None), (3, ""), (4, "x" * 5000)]
    ids = spark.createDataFrame(texts, "doc_id long, text string").select("doc_id", bpe.encode("text", ranks).alias("ids"))
    found = {r[0]: bytes(r[1]) for r in ids.select("doc_id", bpe.decode("ids", ranks)).collect()}
    assert found == {k: (t or "").encode() for k, t in texts}


def test_secrets_by_pattern_and_by_guess_cost():
    # All credentials here are made up for the test.
    text = 'é token = "abcdefgh12" key AKIAABCDEFGHIJKL0 pwd: x7!Kp9#Q2m&a pin: 123456 auth: required ' + "0af3" * 8
    kinds = [(k, text[a:b]) for k, a, b in credentials.find(text)]
    assert kinds == [("assign", 'token = "abcdefgh12'), ("access", "AKIAABCDEFGHIJKL0"), ("guess", "x7!Kp9#Q2m&a"), ("hex", "0af3" * 8)]
    masked = credentials.redact(text)
    assert masked.count("[secret]") == 4 and "123456" in masked and "required" in masked
    assert credentials.find("") == [] and credentials.redact("clean") == "clean"
    assert credentials.find("password: short") == []


@pytest.mark.parametrize(
    "before", ["AWS_SECRET_ACCESS_KEY=", "STRIPE_SECRET_KEY=", "DB_PWD=", "user_pass=", "DB_PASSWORD=", "pwd        = ", "pwd =        ", 'api_key"     :     "']
)
def test_secrets_after_prefixed_names_and_in_aligned_lines(before):
    value = "p@55w0rd!Xy"  # made up for the test
    assert credentials.find(f"a\n{before}{value}\nb") == [("guess", 2 + len(before), 2 + len(before) + len(value))]
    assert credentials.redact(f"{before}{value}") == f"{before}[secret]"


def test_ordinary_text_is_joined_from_its_parts(ranks, monkeypatch):
    joins, beside = [], bpe.BytePairs.beside
    monkeypatch.setattr(bpe.BytePairs, "beside", lambda self, *sides: joins.append(1) or beside(self, *sides))
    text = "It wasn't a long text, but longer than one leaf. " * 100
    library = tiktoken.Encoding("own", pat_str=bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    assert bpe.BytePairs(ranks).encode([text])[0].tolist() == library.encode_ordinary(text)
    assert len(joins) == len(text) // bpe.SPAN


def piece_cost(value, a, b):
    """The price of value[a:b] as one piece, each kind tried on its own."""
    piece, low, prices = value[a:b], value[a:b].lower(), [math.inf]
    if b - a == 1:
        prices.append(credentials._single(piece))
    if b - a > 2 and low in credentials.RANKS:
        prices.append(math.log10(2 * credentials.RANKS[low]) + (piece != low) * 0.3)
    if (not a or not value[a - 1].isalpha()) and (m := credentials.WORDLIKE.match(value, a)) and m.end() == b and credentials._wordlike(piece):
        prices.append(credentials.DICTIONARY)
    if (m := credentials.DATE.match(value, a)) and m.end() == b:
        prices.append(2.1 if b - a == 4 else 4.6)
    if (m := re.compile(r"(.{1,4}?)\1+", re.DOTALL).match(value, a)) and m.end() == b:
        prices.append(sum(map(credentials._single, m[1])) + math.log10((b - a) // len(m[1])))
    walk = all(value[i : i + 2].lower() in credentials.NEXT for i in range(a, b - 1))
    whole = b == len(value) or value[b - 1 : b + 1].lower() not in credentials.NEXT
    if b - a > 2 and walk and whole and (not a or value[a] != value[a - 1]):
        prices.append(math.log10(40 * (b - a)))
    return min(prices)


def test_guess_cost_equals_the_cheapest_of_all_cuts():
    rng = random.Random(8)
    values = ["".join(rng.choices(["qwe", "a", "ab", "Pass", "user", "12", "2024", "!", "é"], k=rng.randint(1, 4)))[:10] for _ in range(120)]
    for value in values:
        inner = range(1, len(value))
        cuts = ((0, *c, len(value)) for n in range(len(value)) for c in combinations(inner, n))
        cheapest = min(sum(piece_cost(value, a, b) for a, b in zip(c, c[1:])) for c in cuts)
        assert credentials.guesses(value) == pytest.approx(cheapest), value


def test_long_values_take_time_in_proportion():
    for value in ("qw" * 50_000, "a" * 100_000, "Aa" * 50_000):
        began = time.process_time()
        credentials.guesses(value)
        assert time.process_time() - began < 5  # seconds; a quadratic scan takes minutes


def test_guess_cost_takes_the_cheapest_cut():
    cost = credentials.guesses
    assert cost("password") < cost("qwertyuiop") < cost("xkqvzjwpmf")
    assert cost("aaaaaaaaaa") < 3 and cost("20240131") < 5
    assert cost("password20240131") <= cost("password") + cost("20240131") + 1e-9


def labelled(spark, n=400):
    rng = random.Random(6)
    plain = ["tree", "house", "river", "stone", "cloud", "green", "walk", "group", "they"]
    rows = []
    for i in range(n):
        words = [rng.choice(plain) for _ in range(40)]
        bad = i % 4 == 0
        if bad:
            words[rng.randrange(40)] = rng.choice(["nastyword", "nastywords"])
        rows.append((i, " ".join(words), int(bad), 1 - int(i % 5 == 0)))
    rows = [(i, t if good else t.upper().replace(" ", "!! "), bad, good) for i, t, bad, good in rows]
    return spark.createDataFrame(rows, "doc_id long, text string, toxic int, quality int"), rows


def test_toxicity_on_held_out_rows(spark):
    docs, rows = labelled(spark)
    model = toxicity.train(docs.drop("toxic"), docs.select("doc_id", "toxic").where("doc_id < 300"))
    found = {r[0]: r[1] for r in docs.select("doc_id", toxicity.toxicity("text", model)).collect()}
    assert sum((found[i] >= 0.5) == bool(bad) for i, _, bad, _ in rows if i >= 300) >= 98
    assert 0 <= model.scores([toxicity.terms(b"", toxicity.TermBuckets())])[0] < 0.5


@pytest.mark.parametrize("is_toxic", [lambda a, b: a and b, lambda a, b: a != b], ids=["both words", "one of two words"])
def test_words_that_matter_only_together(spark, is_toxic):
    """Made-up texts in which neither of two words tells anything alone, or not enough."""
    rng = random.Random(5)
    rows = []
    for i in range(6000):
        a, b = rng.random() < 0.5, rng.random() < 0.5
        words = [f"w{rng.randrange(300)}" for _ in range(15)] + ["those"] * a + ["vermin"] * b
        rng.shuffle(words)
        rows.append((i, " ".join(words), int(is_toxic(a, b))))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train(docs.drop("toxic"), docs.select("doc_id", "toxic").where("doc_id < 5000"))
    found = {r[0]: r[1] for r in docs.where("doc_id >= 5000").select("doc_id", toxicity.toxicity("text", model)).collect()}
    assert sum((found[i] >= 0.5) == bool(bad) for i, _, bad in rows[5000:]) >= 980


def test_margins_equal_a_sum_over_all_pairs():
    rng = np.random.default_rng(3)
    n = toxicity.BUCKETS + 1
    weights, vectors = rng.normal(size=n), rng.normal(size=(n, toxicity.FACTORS))
    weights[-1], vectors[-1] = 0, 0
    rows = [np.array([], np.int32), np.array([4], np.int32), np.array([1, 5, 9, 77, 1000], np.int32)]
    found = toxicity.FactorizationMachine(0.3, weights, vectors).margins(rows)
    for row, margin in zip(rows, found, strict=True):
        assert margin == pytest.approx(0.3 + weights[row].sum() + sum(vectors[i] @ vectors[j] for i, j in combinations(row.tolist(), 2)))


def test_quality_on_held_out_rows(spark):
    docs, rows = labelled(spark)
    model = quality.train(docs.drop("quality"), docs.select("doc_id", "quality").where("doc_id < 300"))
    found = {r[0]: r[1] for r in docs.select("doc_id", quality.quality("text", model)).collect()}
    assert sum((found[i] >= quality.PASS_MARK) == bool(good) for i, _, _, good in rows if i >= 300) >= 98


def test_quality_shuffles_features_instead_of_texts(spark):
    docs, _ = labelled(spark)
    forms = quality.labelled_forms(docs.drop("quality"), docs.select("doc_id", "quality").hint("merge"), "quality", "doc_id", "text")
    plan = forms._jdf.queryExecution().executedPlan().toString()
    assert -1 < plan.find("Exchange") < plan.find("ArrowEvalPython")


def test_every_labelled_document_counts_for_quality(spark):
    # Only one document in 500 is poor; 24,000 are labelled.
    docs = spark.range(24_000).selectExpr("id as doc_id", "if(id % 500 = 7, 'AA BB CC DD', 'aa bb cc dd') as text", "int(id % 500 != 7) as quality")
    forms = docs.select(F.col("doc_id").alias("key"), F.col("quality").cast("double").alias("label"), F.array(*[(F.col("quality") if i == 0 else F.lit(0)).cast("double") for i in range(quality.FEATURES)]).alias("form"))
    pairs = []
    real = quality.LogisticRegression.fit
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(quality.LogisticRegression, "fit", lambda self, rows: (pairs.append(rows.count()), real(self, rows))[1])
        model = quality.fit(forms)
    assert pairs[0] == 24_000 - 48
    assert model.scores(np.eye(quality.FEATURES)[:1])[0] >= quality.PASS_MARK > model.scores(np.zeros((1, quality.FEATURES)))[0]


@pytest.mark.parametrize("value,expected", [(None, "pass mark"), (1, "high"), (0, "low")])
def test_models_without_two_classes(spark, value, expected):
    docs = spark.createDataFrame([(1, "a text"), (2, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(1, value, value)], "doc_id long, toxic int, quality int")
    scores = [r[0] for r in docs.select(quality.quality("text", quality.train(docs, labels))).collect()]
    assert all({"pass mark": abs(s - 0.7) < 1e-9, "high": s > 0.99, "low": s < 0.01}[expected] for s in scores)
    scores = [r[0] for r in docs.select(toxicity.toxicity("text", toxicity.train(docs, labels))).collect()]
    assert len(set(scores)) == 1 and 0 < scores[0] < 1


SPEECH = {
    "en": "the and of that with which this from have when there would",
    "de": "der und die nicht sich auch eine werden nach durch haben schon",
    "fr": "les des une dans pour qui avec mais leur cette nous vous",
    "es": "los las una para por con pero como esta ellos porque cuando",
}


def test_language_on_held_out_rows(spark):
    rng = random.Random(8)
    rows = [(i, " ".join(rng.choices(SPEECH[lang].split(), k=15)), lang) for i, lang in enumerate(list(SPEECH) * 40)]
    odd = [(900, None, None), (901, "", "en"), (902, "123 ... 456", None)]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, lang string")
    model = language.train(docs.where("doc_id < 100 or doc_id >= 900"))
    found = {r["doc_id"]: r["found"] for r in docs.select("doc_id", language.language("text", model).alias("found")).collect()}
    assert all(found[i]["lang"] == lang for i, _, lang in rows if i >= 100)
    assert all(tuple(found[i]) == ("und", 0.0) for i in (900, 901, 902))
    nothing = language.train(docs.where("lang = 'xx'"))
    assert {r[0]["lang"] for r in docs.select(language.language("text", nothing)).collect()} == {"und"}


def test_language_machines_are_fitted_in_tasks(spark, monkeypatch):
    docs = spark.createDataFrame([(i, SPEECH[lang], lang) for i, lang in enumerate(list(SPEECH) * 3)], "doc_id long, text string, lang string")
    monkeypatch.setattr(type(docs), "toPandas", None)  # no text or feature comes to the driver
    model = language.train(docs)
    assert model.families.classes == ["germanic", "romance"] and model.families.machines.shape == (1, language.SIZE + 1)
    assert model.within["romance"].classes == ["es", "fr"]
    assert model.predict([text.encode() for text in SPEECH.values()])["lang"].tolist() == list(SPEECH)


def test_marginal_sums_over_all_segmentations():
    pieces = lattice.Pieces([("▁a", -0.0), ("▁", -1.0), ("a", -2.0), ("b", -3.0), ("ab", -4.0), ("▁ab", -5.0), ("aba", -6.0)])
    text, total = "▁abab", 0.0
    for n in range(len(text)):
        for cuts in combinations(range(1, len(text)), n):
            parts = [text[a:b] for a, b in zip((0, *cuts), (*cuts, len(text)))]
            if all(p in pieces for p in parts):
                total += math.exp(sum(pieces[p] for p in parts))
    assert pieces.marginal("abab") == pytest.approx(math.log(total))
    assert math.isfinite(pieces.marginal("é" * 2000))


def test_document_scores(spark):
    texts = [(1, "a B a"), (2, "b c"), (3, None), (4, "c C new"), (4, "c C new")]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    pieces = lattice.Pieces([("▁", -1.0), *((c, -2.0) for c in "abcnew")])
    rows = lattice.score(docs, docs["doc_id"] < 4, pieces, block_bytes=8).collect()
    counts, n, v = {"a": 2, "b": 2, "c": 1, " ": 3}, 8, 4
    taught = pieces.learned({"▁": 3, "a": 1, "b": 1, "c": 1})
    for r in rows:
        tokens = [*(dict(texts)[r["doc_id"]] or "").lower().split(), " "]
        base = sum(math.log10((counts.get(t, 0) + 0.5) / (n + 0.5 * (v + 1))) for t in tokens)
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(tokens), sum(t in counts for t in tokens), n)
        assert r["base_score"] == pytest.approx(base)
        marginals = [taught.end if t == " " else taught.marginal(t) for t in tokens]
        assert r["pieces_score"] == pytest.approx(sum(marginals) / math.log(10))
        whole = sum(math.log10((counts.get(t, 0) + v * math.exp(m)) / (n + v)) for t, m in zip(tokens, marginals, strict=True))
        assert r["score"] == pytest.approx(whole)
    assert len(rows) == 5
    assert lattice.score(docs.limit(0), docs["doc_id"] < 4, pieces).collect() == []


def test_held_out_texts_are_about_as_likely_as_by_word_counts(spark):
    rng = random.Random(5)
    stems = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(60)]
    docs = spark.createDataFrame([(i, " ".join(rng.choice(stems) + rng.choice(["", "s", "ed", "ing"]) for _ in range(40))) for i in range(100)], "doc_id long, text string")
    # Ranks that say nothing about the texts: the pieces in use come last.
    pieces = lattice.Pieces([(p, -float(i)) for i, p in enumerate([*(f"x{n}" for n in range(3000)), "▁", *"abcdefghinds", "ing", "ed"])])
    rows = lattice.score(docs, docs["doc_id"] < 80, pieces).where("not learn").collect()
    assert len(rows) == 20 and all(math.isfinite(r["score"]) and r["score"] > 1.1 * r["base_score"] for r in rows)


@pytest.mark.parametrize("label", [None, "und"])
def test_texts_stay_when_no_language_is_known(spark, label):
    texts = ["a text", "слово", "語", "123 ...", "", None]
    docs = spark.createDataFrame([(i, t, label) for i, t in enumerate(texts)], "doc_id long, text string, lang string")
    assert sorted(r["doc_id"] for r in stages.known_language(spark, docs, "").collect()) == [0, 1, 2]


def test_one_row_of_each_group_stays(spark):
    same, other, third = ("one two three four five six " + end for end in ("seven", "eight nine ten eleven", "twelve thirteen fourteen fifteen"))
    rows = [(5, same), (5, same), (3, same), (None, same), (None, other), (None, other), (7, third), (7, "a text of its own"), (8, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    kept = [tuple(r) for r in stages.one_of_each_group(spark, docs, "").collect()]
    assert sorted(kept, key=str) == sorted([(3, same), (None, other), (7, third), (7, "a text of its own"), (8, None)], key=str)


def test_groups_of_documents_with_ids_need_no_copy_of_the_texts(spark, monkeypatch):
    same = "one two three four five six seven eight"
    docs = spark.createDataFrame([(9, same), (4, same), (5, "another text of more than five words"), (6, None), (7, None)], "doc_id long, text string")
    monkeypatch.setattr(stages, "run_folder", None)
    assert sorted(r.doc_id for r in stages.one_of_each_group(spark, docs, "").collect()) == [4, 5, 6, 7]


def test_stages_take_odd_tables(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet")
    for stage in (stages.known_language, stages.one_of_each_group, stages.without_benchmark_passages, stages.masked_secrets):
        assert stage(spark, docs.limit(0), odd_dir).collect() == []
        kept = stage(spark, docs, odd_dir)
        assert kept.columns == docs.columns and 0.5 * docs.count() < kept.count() <= docs.count()
    assert stages.token_ids(spark, docs, odd_dir).where("token_ids is null").isEmpty()
