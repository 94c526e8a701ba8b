"""Held-out accuracy of language identification, and the corpus pipeline on planted rows. The texts are made up."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from storepulse.llm import byte_bpe, language_id

SYLLABLES = {"en": "the ing tion and er st ly wh", "de": "ein sch ung der ich für ß zu", "fr": "eau oi qui é les ment aux ç"}


def _text(rng: random.Random, lang: str, n: int) -> str:
    parts = SYLLABLES[lang].split()
    return " ".join("".join(rng.choices(parts, k=rng.randrange(1, 4))) for _ in range(n)).capitalize()


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(6)
    made = [(lang := rng.choice(["en", "en", "en", "de", "fr"]), _text(rng, lang, rng.choice([8, 40, 120]))) for _ in range(400)]
    rows = [(i, text, lang, "s", len(text), 0.5) for i, (lang, text) in enumerate(made)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, score double")


def test_held_out_accuracy(spark, docs):
    model = language_id.fit_languages(docs, usable=docs["doc_id"] % 4 != 2, max_texts=300)
    out = language_id.predict_languages(docs.where("doc_id % 4 = 2"), model).collect()
    assert np.mean([r.lang == r.lang_pred for r in out]) > 0.97 and all(0 <= r.score <= 1 for r in out)
    assert (model.weights == 0).mean() > 0.5
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 !? \n"), (4, "der ung " * 50_000)], "doc_id long, text string")
    got = {r.doc_id: (r.lang_pred, r.score) for r in language_id.predict_languages(odd, model).collect()}
    assert got[1] == got[2] == got[3] == ("und", 0.0) and got[4][0] == "de"


def test_without_labels_or_with_one(spark, docs):
    none = language_id.fit_languages(docs.limit(0))
    assert none.predict("words") == ("und", 0.0)
    assert language_id.fit_languages(docs.where("lang = 'de'")).predict("words") == ("de", 1.0)


def test_sample_reaches_very_frequent_languages(spark):
    rows = spark.range(20_000_000).select(F.xxhash64("id").alias("place"))
    assert 5 < rows.where(language_id.drawn(F.col("place"), 1000, 1_000_000_001)).count() < 50
    assert rows.limit(100).where(language_id.drawn(F.col("place"), 7, 7)).count() == 100


def test_documents_without_any_label_stay(spark, docs):
    fresh = docs.withColumn("lang", F.lit(None).cast("string"))
    assert corpus_pipeline.identify_language(spark, fresh, "").count() == docs.count()


def test_score_limit_follows_the_number_of_languages():
    limits = [corpus_pipeline.min_language_score(n) for n in (1, 2, 4, 100)]
    assert limits[0] == 1 and 0.5 < limits[1] < 0.6 and abs(limits[2] - 0.35) < 1e-9 and 0.01 < limits[3] < 0.2


def test_temperature_makes_scores_honest():
    rng = np.random.default_rng(0)
    targets = rng.integers(0, 2, 4000)
    sure = np.eye(2)[np.where(rng.random(4000) < 0.8, targets, 1 - targets)] * 5
    assert abs(language_id._softmax(sure / language_id.fit_temperature(sure, targets)).max(axis=1).mean() - 0.8) < 0.02


def test_pipeline_keeps_clean_documents(spark, docs, tmp_path):
    rng = random.Random(8)
    item, text = _text(rng, "en", 30), _text(rng, "en", 150)
    planted = [(1000, text, "en"), (1001, text, "en"), (1002, f"{_text(rng, 'en', 90)} {item} {_text(rng, 'en', 90)}", "en"), (1003, "77 !", "en"),
               (1004, None, None), *((1100 + i, f"{_text(rng, 'fr', 60)}\nTous les droits aux eau", "fr") for i in range(12))]
    rows = docs.where("length(text) > 200").union(spark.createDataFrame(
        [(i, x, lang, None, len(x or ""), None) for i, x, lang in planted], docs.schema))
    rows.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    now = spark.read.parquet(f"{tmp_path}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        now = corpus_pipeline.land(stage(spark, now, str(tmp_path)), "stage")
        assert now.schema.names == docs.columns and now.where("n_chars != length(text)").isEmpty()
    kept = {r.doc_id: r.text for r in now.collect()}
    assert {r.doc_id for r in rows.select("doc_id").collect()} - kept.keys() == {1001, 1003, 1004}
    assert item not in kept[1002] and all("droits" not in kept[1100 + i] for i in range(12))
    tokens = byte_bpe.decode_tokens(corpus_pipeline.run(spark, str(tmp_path)), byte_bpe.read_ranks())
    assert {r.doc_id: r.decoded.decode() for r in tokens.collect()} == kept
