"""Streams restarted between arrivals of made-up sales and requests, against one batch over everything."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from storepulse.operators import summaries as SM
from storepulse.operators.reports import sliding_average_alerts
from storepulse.session import work_path
from storepulse.sources.streams import read_table_stream
from storepulse.streaming import live

START = dt.datetime(2026, 2, 1, 22, 0)


def _rounded(df) -> list[tuple]:
    return sorted((tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in df.collect()), key=repr)


@pytest.fixture(scope="module")
def arrivals(spark):
    """Three deliveries of sales; each has some that are hours late, and store S1 sells most."""
    rng = random.Random(3)
    rows = []
    for i in range(900):
        arrival = START + dt.timedelta(seconds=40 * i)
        sold = arrival - dt.timedelta(hours=rng.choice([0] * 12 + [3]), seconds=rng.randrange(120))
        price = rng.choice([5.0, 6.0, 7.0, 90.0 if i % 50 == 0 else 6.5])
        rows.append((i, sold, arrival, rng.choice(["S1", "S1", "S2"]), rng.choice(["P1", "P2"]), "C", 1, price, price * 20))
    df = spark.createDataFrame(rows, "seq_no long, event_time timestamp, enqueued_time timestamp, store_id string, "
                                     "product_id string, category string, units_sold long, unit_price double, revenue double")
    return df.withColumn("event_date", F.to_date("event_time"))


def _feed(spark, arrivals, start, check, read):
    """Append a delivery to the sales table, run the stream, stop it, and compare; three times."""
    root = work_path(spark, "live")
    for step in range(3):
        arrivals.where(F.col("seq_no").between(300 * step, 300 * step + 299)).write.mode("append").partitionBy(
            "event_date").parquet(f"{root}/tx")
        tx = read_table_stream(spark, f"{root}/tx", arrivals.schema)
        for _ in range(1 + (step == 1)):  # a run without new sales changes nothing
            start(tx, root).awaitTermination()
        check(spark.read.parquet(f"{root}/tx"), read(spark, f"{root}/out"))


@pytest.mark.parametrize("keys, build, end", [
    (SM.SUMMARY_KEYS, SM.with_previous_and_rolling, "window_end"),
    (("store_id", "category"), lambda w: SM.realtime_tiles(SM.with_previous_and_rolling(w)), "tile_time")])
def test_window_tables_equal_batch_after_each_restart(spark, arrivals, keys, build, end):
    def start(tx, root):
        return live.start_window_table(tx, f"{root}/out", f"{root}/cp", build, end, keys)

    _feed(spark, arrivals, start, lambda tx, out: _same(build(SM.five_minute_windows(tx)), out),
          lambda spark, path: live.read_live(spark, path, keys))


ALERTS = "alert_time timestamp, store_id string, type string, value double, score double, seq_no bigint"


def test_alerts_equal_batch_after_each_restart(spark, arrivals):
    def start(tx, root):
        return live.start_alert_table(tx, f"{root}/tx", f"{root}/out", f"{root}/cp", SM.spike_and_dip, "alert_time")

    _feed(spark, arrivals, start, lambda tx, out: _same(SM.spike_and_dip(tx), out),
          lambda spark, path: live.read_alerts(spark, path, "alert_time", ALERTS))


def test_a_late_sale_withdraws_alerts_and_leaves_other_hours_alone(spark):
    """Made-up sales: two dear ones alert alone; a cheap one that arrives later lowers the mean of one of them."""
    columns = "seq_no long, event_time timestamp, store_id string, revenue double"
    schema = "seq_no bigint, store_id string, event_time timestamp, avg_revenue_15m double, rows_15m bigint"
    root, before = work_path(spark, "withdrawn"), START - dt.timedelta(minutes=5)
    seen = []
    for rows in ([(1, START, "S1", 600.0), (2, START, "S2", 700.0)], [(3, before, "S1", 10.0)]):
        df = spark.createDataFrame(rows, columns).withColumn("event_date", F.to_date("event_time"))
        df.write.mode("append").partitionBy("event_date").parquet(f"{root}/tx")
        live.start_alert_table(read_table_stream(spark, f"{root}/tx", df.schema), f"{root}/tx", f"{root}/out", f"{root}/cp",
                               sliding_average_alerts, "event_time").awaitTermination()
        seen.append({r.seq_no for r in live.read_alerts(spark, f"{root}/out", "event_time", schema).collect()})
    assert seen == [{1, 2}, {2}]
    second = spark.read.parquet(f"{root}/out/span=1_to_1")
    assert {r.store_id for r in second.collect()} == {"S1"}


def _same(expected, got):
    rows = _rounded(expected)
    assert rows and _rounded(got.select(*expected.columns)) == rows
