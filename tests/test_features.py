"""Feature operators: vocabularies, holdout hashing, standardization and the row minimum."""

from __future__ import annotations

import datetime as dt
import hashlib

import pytest

from storepulse.operators import features as FE


def test_vocabulary_is_sorted_and_unseen_is_minus_one(spark):
    df = spark.createDataFrame([("b",), ("a",), ("c",), ("a",), (None,)], "store_id string")
    vocab = FE.fit_vocabulary(df, "store_id")
    assert sorted((r.value, r.code) for r in vocab.collect()) == [("a", 0), ("b", 1), ("c", 2)]
    new = spark.createDataFrame([("c",), ("z",), (None,)], "store_id string")
    got = sorted((r.store_id or "", r.enc) for r in FE.encode(new, "store_id", vocab, "enc").collect())
    assert got == [("", -1), ("c", 2), ("z", -1)]


def test_holdout_follows_md5_rule(spark):
    df = spark.range(0, 500).withColumnRenamed("id", "seq_no")
    got = {r.seq_no: r.is_test for r in FE.holdout(df).collect()}
    for k, v in got.items():
        assert v == (int(hashlib.md5(str(k).encode()).hexdigest()[:8], 16) % 100 < 20)


def test_standardize_uses_training_population_stats(spark):
    train = spark.createDataFrame([(1.0, 5.0), (3.0, 5.0)], "a double, b double")
    test = spark.createDataFrame([(5.0, 7.0)], "a double, b double")
    tr, te = FE.standardize(train, test, ["a", "b"])
    assert sorted(r.a for r in tr.collect()) == [-1.0, 1.0]
    row = te.first()
    assert row.a == 3.0 and row.b == 2.0


def test_too_few_rows_is_an_error(spark):
    tx = spark.createDataFrame(
        [(i, dt.datetime(2026, 2, 1, 10), "S1", "P1", "C", 1, 2.0, None, "rainy", 0) for i in range(10)],
        "seq_no long, event_time timestamp, store_id string, product_id string, category string, units_sold long, "
        "revenue double, temperature double, weather string, holiday long")
    with pytest.raises(ValueError):
        FE.training_features(tx)


def test_feature_order_has_fourteen_inputs():
    assert len(FE.FEATURES) == 14 and FE.FEATURES[0] == "hour" and FE.FEATURES[-1] == "holiday"
