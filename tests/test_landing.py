"""Feeds landed in several deliveries, with late and repeated messages. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from storepulse.operators import feeds as FD
from storepulse.operators import summaries as SM
from storepulse.session import work_path
from storepulse.sources import folders
from storepulse.sources.streams import read_table_stream
from storepulse.streaming import jobs, live
from storepulse.streaming.increments import Increments
from storepulse.streaming.landing import landing_report

NOW = dt.datetime(2026, 2, 20, 12, 0)
SALE = '{"timestamp": "%sZ", "store_id": "S1", "product_id": "P1", "quantity": 1, "price": 2.5}'
MESSAGES = "seq_no bigint, partition_id int, enqueued_time timestamp, body string"


def _message(seq: int, arrived: dt.datetime, body: str | None = None) -> tuple:
    return seq, 0, arrived, body or SALE % arrived.isoformat()


def _deliver(spark, rows: list[tuple], schema: str, folder: str):
    """Add a file to a feed and stream the feed."""
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)
    return read_table_stream(spark, folder, spark.createDataFrame([], schema).schema)


def test_late_messages_land_once(spark):
    """Messages five days older than the newest count once, also when a restart lies between and when repeated."""
    root = work_path(spark, "late")
    products = spark.createDataFrame([("P1", "Dairy")], "product_id string, category string")
    old = NOW - dt.timedelta(days=5)
    deliveries = [[_message(s, NOW) for s in range(40_000, 40_050)],
                  [_message(s, old) for s in range(10)] + [_message(40_001, NOW), _message(3, old), _message(90, old, "no JSON")],
                  [_message(s, old) for s in range(5, 15)] + [_message(90, old, "no JSON")]]
    for delivery in deliveries:
        feed = _deliver(spark, delivery, MESSAGES, f"{root}/feed")
        jobs.start_transactions(feed, products, f"{root}/tx", f"{root}/cp").awaitTermination()
    landed = spark.read.schema(jobs.TRANSACTIONS).parquet(f"{root}/tx")
    assert sorted(r.seq_no for r in landed.collect()) == [*range(15), *range(40_000, 40_050)]
    assert landing_report(spark, f"{root}/tx", jobs.TRANSACTIONS).first() == (66, 1)


def test_a_batch_repeated_after_a_crash_changes_nothing(spark, monkeypatch):
    root = work_path(spark, "crash")
    products = spark.createDataFrame([("P1", "Dairy")], "product_id string, category string")
    feed = _deliver(spark, [_message(s, NOW) for s in range(5)], MESSAGES, f"{root}/feed")
    publish = folders.publish

    def fail(df, path, partition_by=()):
        if "/tx/" in path:
            raise RuntimeError("made-up crash before the batch appears")
        publish(df, path, partition_by)

    monkeypatch.setattr(folders, "publish", fail)
    with pytest.raises(Exception, match="made-up crash"):
        jobs.start_transactions(feed, products, f"{root}/tx", f"{root}/cp").awaitTermination()
    monkeypatch.setattr(folders, "publish", publish)
    jobs.start_transactions(feed, products, f"{root}/tx", f"{root}/cp").awaitTermination()
    assert sorted(r.seq_no for r in spark.read.parquet(f"{root}/tx").collect()) == [*range(5)]


def test_readings_that_arrive_later_count(spark):
    """A sale first has no weather; a reading and a tick that arrive in later batches change its window."""
    root = work_path(spark, "correlation")
    feeds = {"sales": (MESSAGES, [[_message(s, NOW + dt.timedelta(minutes=s)) for s in range(40)], [_message(99, NOW)], []]),
             "readings": ("reading_id bigint, event_ts string, store_id string, temperature double, weather string, humidity_pct double, "
                          "enqueued_time timestamp",
                          [[(1, "2026-02-20T12:20:00Z", "S1", 20.0, "Rain", 1.0, NOW), (9, "2026-02-20T12:20:00Z", None, 2.0, "Rain", 1.0, NOW)],
                           [(2, "2026-02-20T12:03:00Z", "S1", 33.0, "Clear", 1.0, NOW), (1, "2026-02-20T12:20:00Z", "S1", 20.0, "Rain", 1.0, NOW)],
                           [(3, "2026-02-20T12:45:00Z", "S1", 10.0, None, 1.0, NOW)]]),
             "ticks": ("tick_id bigint, event_ts string, symbol string, price double",
                       [[], [(1, "2026-02-20T12:10:00Z", "AAA", 300.0)], [(2, "2026-02-20T12:31:00Z", "BBB", 10.0)]])}
    start = {"sales": jobs.start_correlation_sales, "readings": jobs.start_weather_clean, "ticks": jobs.start_stock_clean}
    seen = []
    for step in range(3):
        for name, (schema, deliveries) in feeds.items():
            stream = _deliver(spark, deliveries[step], schema, f"{root}/raw_{name}")
            start[name](stream, f"{root}/{name}", f"{root}/cp_{name}").awaitTermination()
        live.start_correlation(spark, *(f"{root}/{n}" for n in ("sales", "readings", "ticks", "table", "cp"))).awaitTermination()
        found = live.read_live(spark, f"{root}/table", ("store_id",))
        inputs = FD.correlation_inputs(*(spark.read.parquet(f"{root}/raw_{name}") for name in feeds))
        expected = FD.weather_sales_correlation(*inputs)
        assert sorted(found.collect(), key=repr) == sorted(expected.collect(), key=repr)
        seen.append({(r.window_end, r.weather): r.tx_count for r in found.collect()})
    quarter = NOW + dt.timedelta(minutes=15)
    assert (quarter, "clear") not in seen[0] and seen[1][quarter, "clear"] == 5


def test_an_increment_follows_its_new_sales(spark):
    """One more sale adds a few rows, however many the table has."""
    root = work_path(spark, "small")
    schema = ("seq_no long, event_time timestamp, enqueued_time timestamp, store_id string, product_id string, category string, "
              "units_sold long, unit_price double, revenue double")
    many = [(i, NOW + dt.timedelta(minutes=i % 600), NOW, f"S{i % 20}", "P", "C", 1, 1.0, 1.0) for i in range(6000)]
    for delivery in (many, [(9999, NOW, NOW, "S1", "P", "C", 1, 1.0, 1.0)]):
        tx = _deliver(spark, delivery, schema, f"{root}/tx")
        live.start_window_table(tx, f"{root}/out", f"{root}/cp", SM.with_previous_and_rolling, "window_end").awaitTermination()
    sizes = [spark.read.parquet(f"{root}/{name}/span={i}_to_{i}").count() for name in ("out", "out_parts") for i in (0, 1)]
    assert sizes[0] == 600 and 1 <= sizes[1] <= 24 and sizes[3] == 1


def test_increments_merge_as_they_age(spark):
    path = work_path(spark, "increments")
    table = Increments(spark, path, lambda rows: rows.groupBy("k").agg(F.sum("n").alias("n")), fan=2)
    for batch in range(11):
        for _ in range(2):  # a repeated batch finds its increment in place
            table.add(spark.createDataFrame([(batch % 3, 1)], "k int, n bigint"), batch)
        table.settle(batch)
        totals = {r.k: r.n for r in table.read().groupBy("k").agg(F.sum("n").alias("n")).collect()}
        assert totals == {k: len(range(k, batch + 1, 3)) for k in range(min(batch + 1, 3))}
    assert {"span=0_to_7", "span=8_to_9", "span=10_to_10"} <= set(folders.names_in(spark, path)) and len(folders.names_in(spark, path)) < 9
