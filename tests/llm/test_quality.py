"""The quality classifier on texts it hasn't learned from, and its edge cases. The texts are made up."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from storepulse.llm import compression_quality as CQ

WORDS = "the river runs past old mills and quiet gardens where people meet to talk about bread weather songs".split()


def _text(rng: random.Random, good: bool) -> str:
    words = rng.choices(WORDS, k=rng.randrange(40, 120))
    return " ".join(words).capitalize() + "." if good else " ".join(w.upper() + rng.choice(["$$$", "!!", "###"]) for w in words)


def test_held_out_texts_are_told_apart(spark):
    rng = random.Random(4)
    rows = [(i, _text(rng, i % 3 > 0), int(i % 3 > 0)) for i in range(900)]
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(i, q) for i, _, q in rows], "doc_id long, quality int")
    model = CQ.fit_quality(docs, labels, usable=F.col("doc_id") < 600)
    found = {r.doc_id: r.score for r in CQ.score_quality(docs, model).where("doc_id >= 600").collect()}
    assert sum((found[i] >= 0.5) == bool(q) for i, _, q in rows[600:]) >= 0.98 * 300
    assert model == CQ.fit_quality(docs.repartition(7), labels, usable=F.col("doc_id") < 600)


def test_scores_shrink_to_the_share_of_good_texts(spark):
    rng = random.Random(4)
    docs = spark.createDataFrame([(i, _text(rng, i % 4 > 0), "own") for i in range(400)] + [(400, "", ""), (401, None, ""), (None, "x", "")],
                                 "doc_id long, text string, score string")
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(400)] + [(3, 0), (5, None), (None, 1), (9999, 1)], "doc_id long, quality int")
    scored = CQ.score_quality(docs, CQ.fit_quality(docs, labels))
    assert scored.columns == ["doc_id", "text", "score"]
    found = {r.doc_id: r.score for r in scored.collect()}
    assert len(found) == 403 and all(0 <= x <= 1 for x in found.values())
    assert found[400] == found[401] and abs(found[400] - 0.75) < 0.01


def test_without_labels_of_both_kinds(spark):
    docs = spark.createDataFrame([(1, "some text"), (2, "more")], "doc_id long, text string")
    for labels, score in (([], 0.5), ([(1, 1), (2, 1)], 2.5 / 3)):
        model = CQ.fit_quality(docs, spark.createDataFrame(labels, "doc_id long, quality int"))
        assert {round(r.score, 6) for r in CQ.score_quality(docs, model).collect()} == {round(score, 6)}
    assert CQ.score_quality(docs.limit(0), model).isEmpty()
