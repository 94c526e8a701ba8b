"""Skew-safe building blocks give the same answers as plain per-key windows.

The rows are made up for the test: one hot key carries a third of them and
times cross bucket edges, so context rows and carried state are exercised.
"""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from storepulse.operators.feeds import weather_as_of
from storepulse.operators.windows import trailing_time_window

T0 = dt.datetime(2026, 2, 1)


def _events(spark, n=3000, seed=3):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        key = "HOT" if i % 3 == 0 else f"K{rnd.randint(1, 40)}"
        t = T0 + dt.timedelta(seconds=rnd.randint(0, 3 * 86_400))
        rows.append((i, key, t, float(rnd.randint(1, 100))))
    return spark.createDataFrame(rows, "id long, k string, t timestamp, v double")


def test_trailing_window_matches_plain_range_window(spark):
    df = _events(spark)
    got = trailing_time_window(df, ["k"], "t", 900, {"s": F.sum("v"), "n": F.count("*")}, bucket_seconds=3600)
    w = Window.partitionBy("k").orderBy(F.unix_micros("t")).rangeBetween(-(900 * 1_000_000 - 1), 0)
    exp = df.select("*", F.sum("v").over(w).alias("s"), F.count("*").over(w).alias("n"))
    assert sorted(got.select("id", "s", "n").collect()) == sorted(exp.select("id", "s", "n").collect())


def test_as_of_join_matches_latest_reading(spark):
    rnd = random.Random(5)
    sales = _events(spark).select(F.col("id").alias("seq_no"), F.col("k").alias("store_id"),
                                  F.col("t").alias("event_time"))
    readings = spark.createDataFrame(
        [(i, "HOT" if i % 2 else f"K{rnd.randint(1, 40)}", T0 + dt.timedelta(seconds=rnd.randint(0, 3 * 86_400)),
          float(i), "sunny") for i in range(600)],
        "reading_id long, store_id string, reading_time timestamp, temperature double, weather_norm string")
    got = {r.seq_no: r.reading_id for r in weather_as_of(sales, readings, bucket_seconds=3600).collect()}
    rs = sorted(readings.collect(), key=lambda r: (r.reading_time, r.reading_id))
    for s in sales.collect():
        best = [r.reading_id for r in rs if r.store_id == s.store_id and r.reading_time <= s.event_time]
        assert got[s.seq_no] == (best[-1] if best else None)
