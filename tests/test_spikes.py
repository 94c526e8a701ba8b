"""Spike-and-dip detection equals a plain search, also for busy stores with long histories."""

from __future__ import annotations

import datetime as dt
import random
from statistics import NormalDist, mean, stdev

import pytest

from storepulse.operators.summaries import spike_and_dip


@pytest.mark.parametrize("history", [7, 4_000])
def test_alerts_equal_a_plain_search(spark, history):
    # Made-up sales around midnight: one busy store with equal times, and one that sells at a constant price.
    rng, start = random.Random(3), dt.datetime(2026, 2, 10, 23)
    sales = [(i, "busy", start + dt.timedelta(seconds=rng.randrange(7_200)), rng.choice((3.9, 10.0, 12.5)) * (50 if i % 300 == 0 else 1))
             for i in range(12_000)]
    sales += [(20_000 + i, "even", start + dt.timedelta(minutes=i), 5.0 if i != 40 else 900.0) for i in range(60)]
    limit, expected = NormalDist().inv_cdf(0.975), {}
    for store in ("busy", "even"):
        rows = sorted((t, i, float(int(v))) for i, s, t, v in sales if s == store)
        first = 0
        for at, (t, i, v) in enumerate(rows):
            while rows[first][0] < t - dt.timedelta(minutes=30):
                first += 1
            past = [x[2] for x in rows[max(first, at - history):at]] if at % 20 == 0 or v > 100 else []
            if len(past) >= 5 and stdev(past) and abs(v - mean(past)) / stdev(past) > limit:
                expected[i] = abs(v - mean(past)) / stdev(past)
    rows = spark.createDataFrame(sales, "seq_no long, store_id string, event_time timestamp, revenue double")
    found = {r.seq_no: r.score for r in spike_and_dip(rows, history=history).collect()}
    assert len(expected) > 30 and {i: found.get(i) for i in expected} == pytest.approx(expected)
