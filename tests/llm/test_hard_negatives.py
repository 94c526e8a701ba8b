"""Hard negatives against scoring every pair of rows."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from storepulse.llm import hard_negatives as HN

SCHEMA = "vec_id long, embedding array<float>, label int, score string, block int"


def _rows() -> list[tuple]:
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(3, 11))
    rows = []
    for i in range(240):
        vector = (centres[i % 3] + rng.normal(scale=0.4, size=11)).astype(np.float32).tolist()
        rows.append((i, vector, (i % 3 + (i % 7 == 0)) % 3, "own", 1))
    rows += [(i, rows[5][1], 1, "tie", 1) for i in range(300, 312)]
    rows += [rows[5]] * 3  # repeated rows count once
    return rows + [(400, None, 1, "", 1), (401, [1.0, None], 1, "", 1), (402, [math.inf, 1.0], 1, "", 1), (403, [math.nan], 1, "", 1),
                   (404, [9.0] * 11, None, "", 1), (None, [9.0] * 11, 1, "", 1), (420, [], 1, "", 1), (405, [2.0, -1.0], 0, "", 1)]


def _expected(rows: list[tuple], positives: int = 5, negatives: int = 3) -> set[tuple]:
    known = {}
    for i, vector, label, *_ in rows:
        if None not in (i, vector, label) and all(x is not None and math.isfinite(x) for x in vector):
            known[i] = (label, [math.floor(256 * x) for x in vector])

    def score(i: int, j: int) -> int:
        return sum(x * y for x, y in zip(known[i][1], known[j][1]))

    found = set()
    for anchor in (i for i in known if i % 20 == 0):
        ranked = sorted((-score(anchor, i), i) for i in known)
        near = [(-s, i) for s, i in ranked if i != anchor and known[i][0] == known[anchor][0]][:positives]
        for top, positive in near:
            hard = [(-s, i) for s, i in ranked if known[i][0] != known[anchor][0] and 50 * top <= -100 * s <= 95 * top][:negatives]
            found |= {(anchor, positive, rank, i, top, s) for rank, (s, i) in enumerate(hard, 1)}
    return found


@pytest.mark.parametrize("blocks", [{}, {"block_rows": 20, "block_anchors": 4}])
def test_mined_rows_equal_all_pairs(spark, blocks):
    rows = _rows()
    found = HN.mine_hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 20 == 0, **blocks).collect()
    assert len(found) == len(set(found)) > 50
    assert set(map(tuple, found)) == _expected(rows)


def test_text_labels_and_no_rows(spark):
    rows = _rows()
    named = spark.createDataFrame(rows, SCHEMA).withColumn("label", F.col("label").cast("string"))
    assert set(map(tuple, HN.mine_hard_negatives(named, F.col("vec_id") % 20 == 0).collect())) == _expected(rows)
    assert HN.mine_hard_negatives(named.limit(0), F.col("vec_id") % 20 == 0).isEmpty()


def test_looked_up_scores_are_inner_products():
    rng = np.random.default_rng(1)
    for low, high in ((-300, 300), (0, 9), (-8, 0), (0, 1), (-40_000, 7)):
        anchors, rows = rng.integers(low, high, (9, 16)), rng.integers(low, high, (33, 16)).astype(np.int32)
        assert (HN.scores(HN.subset_sums(anchors, np.int64), HN.bit_planes(rows)) == rows @ anchors.T).all()
