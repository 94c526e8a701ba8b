"""Sales pipeline: the message gate, streams against batch, live summaries and feeds."""

from __future__ import annotations

import datetime as dt
import json
import re

import pytest
from pyspark.sql import functions as F

from storepulse.operators import feeds as FD
from storepulse.operators import summaries as SM
from storepulse.operators.ingest import sales_transactions
from storepulse.plans import pipeline as P
from storepulse.plans import sql_pipeline as S
from storepulse.plans.common import table, transactions
from storepulse.sources.tables import read_table
from tests.compare import assert_same, duck

SQL_CASES = [
    ("sales_window_summary", P.sales_window_summary, S.SALES_WINDOW_SUMMARY_SQL,
     ["window_start", "store_id", "product_id", "category"]),
    ("realtime_tiles", P.realtime_tiles, S.REALTIME_TILES_SQL, ["tile_time", "store_id", "category"]),
    ("hourly_trend", P.hourly_trend, S.HOURLY_TREND_SQL, ["window_start", "store_id", "category"]),
    ("zscore_alert_append", P.zscore_alert_append, S.ZSCORE_ALERT_APPEND_SQL, ["alert_time", "store_id", "type"]),
    ("weather_feed_clean", P.weather_feed_clean, S.WEATHER_FEED_CLEAN_SQL, ["reading_id"]),
    ("stock_feed_clean", P.stock_feed_clean, S.STOCK_FEED_CLEAN_SQL, ["tick_id"]),
    ("weather_as_of_join", P.weather_as_of_join, S.WEATHER_AS_OF_JOIN_SQL, ["seq_no"]),
    ("hopping_summary", P.hopping_summary, S.HOPPING_SUMMARY_SQL, ["window_start", "store_id", "product_id"]),
    ("weather_sales_correlation", P.weather_sales_correlation, S.WEATHER_SALES_CORRELATION_SQL,
     ["window_end", "store_id", "weather"]),
    ("weather_sales_correlation_batch", P.weather_sales_correlation_batch, S.WEATHER_SALES_CORRELATION_SQL,
     ["window_end", "store_id", "weather"]),
]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def base(request, data_root, odd_dir):
    return odd_dir if request.param == "odd" else f"{data_root}/{request.param}"


@pytest.mark.parametrize("name,job,sql,key", SQL_CASES, ids=[c[0] for c in SQL_CASES])
def test_pipeline_job_matches_reference_sql(spark, base, name, job, sql, key):
    assert_same(job(spark, base), duck(base), sql, key)


GATE_TS = re.compile(r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(Z|\.\d{1,6}Z|[+-]\d{2}:\d{2})")


def _int(v):
    if isinstance(v, bool):
        return int(v)
    if isinstance(v, int):
        return v
    if isinstance(v, float):
        return int(v)
    if isinstance(v, str) and re.fullmatch(r"\s*[+-]?\d+\s*", v):
        return int(v)
    return None


def _num(v):
    if isinstance(v, (bool, int, float)):
        return float(v)
    if isinstance(v, str) and re.fullmatch(r"\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*", v):
        return float(v)
    return None


def _text(v):
    return "None" if v is None else ("True" if v is True else "False" if v is False else str(v))


def _gate(rows, stores, products):
    out, seen = {}, set()
    for seq, enq, body in sorted(rows):
        if seq in out:
            continue
        try:
            e = json.loads(body)
        except Exception:
            e = None
        if not isinstance(e, dict):
            out[seq] = "malformed"
            continue
        if {"timestamp", "store_id", "product_id", "quantity", "price"} - set(e):
            out[seq] = "missing_fields"
            continue
        q, p = _int(e["quantity"]), _num(e["price"])
        if q is None or p is None:
            out[seq] = "type_error"
            continue
        if not 1 <= q <= 100:
            out[seq] = "quantity_out_of_range"
            continue
        if not 0.01 <= p <= 10000:
            out[seq] = "price_out_of_range"
            continue
        s, pr = _text(e["store_id"]), _text(e["product_id"])
        if s not in stores:
            out[seq] = "unknown_store"
            continue
        if pr not in products:
            out[seq] = "unknown_product"
            continue
        ts = e["timestamp"]
        t = None
        if isinstance(ts, str) and GATE_TS.fullmatch(ts):
            t = dt.datetime.fromisoformat(ts.replace("Z", "+00:00"))
        if t is None:
            out[seq] = "invalid_timestamp"
            continue
        if abs((enq - t).total_seconds()) > 24 * 3600:
            out[seq] = "stale_timestamp"
            continue
        key = (ts, s, pr, q, p)
        out[seq] = "duplicate" if key in seen else "ok"
        seen.add(key)
    return out


def test_sales_gate_matches_ordered_rules(spark, base):
    con = duck(base)
    rows = con.execute("SELECT seq_no, enqueued_time, body FROM sale_events").fetchall()
    stores = {r[0] for r in con.execute("SELECT store_id FROM stores").fetchall()}
    products = {r[0] for r in con.execute("SELECT product_id FROM products").fetchall()}
    exp = _gate(rows, stores, products)
    got = {r.seq_no: r.reason for r in P.sales_event_validation(spark, base).collect()}
    assert got == exp
    summary = {r.reason: r for r in P.validation_summary(spark, base).collect()}
    assert abs(sum(r.share for r in summary.values()) - 1) < 1e-9
    assert sum(r.messages for r in summary.values()) == len(exp)
    clean = {r.seq_no for r in P.clean_valid_sales(spark, base).collect()}
    assert clean == {k for k, v in exp.items() if v == "ok"}


def _contract(body):
    try:
        e = json.loads(body)
    except Exception:
        return "malformed"
    if not isinstance(e, dict):
        return "malformed"
    fields = ("timestamp", "store_id", "product_id", "quantity", "price", "temperature", "weather", "holiday")
    if any(f not in e for f in fields):
        return "missing"
    kinds = {"timestamp": (str,), "store_id": (str,), "product_id": (str,), "quantity": (int,),
             "price": (int, float), "temperature": (int, float), "weather": (str,), "holiday": (int,)}
    for f in fields:
        if e[f] is None or not isinstance(e[f], kinds[f]):
            return f"type:{f}"
    if e["holiday"] not in (0, 1):
        return "holiday"
    if not e["quantity"] > 0:
        return "quantity"
    if not e["price"] > 0:
        return "price"
    return None


def test_event_contract_matches_json_types(spark, base):
    rows = duck(base).execute("SELECT DISTINCT seq_no, body FROM sale_events").fetchall()
    got = {r.seq_no: (r.passes, r.failed_check) for r in P.event_contract_check(spark, base).collect()}
    for seq, body in rows:
        want = _contract(body)
        assert got[seq] == (want is None, want), (seq, body)


def test_log_replay_classifies_lines(spark, base):
    rows = duck(base).execute("SELECT DISTINCT seq_no, body FROM sale_events").fetchall()
    got = {r.seq_no: (r.status, r.field_count) for r in P.event_log_replay(spark, base).collect()}
    for seq, body in rows:
        if body.strip() == "":
            want = ("blank", None)
        else:
            try:
                e = json.loads(body)
            except Exception:
                e = None
            want = ("parsed", len(e)) if isinstance(e, dict) else ("malformed", None)
        assert got[seq] == want, (seq, body)


def _rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.select(*cols).collect())


def test_streaming_ingest_equals_batch(spark, base):
    cols = list(transactions(spark, base).columns)
    assert _rows(P.sales_stream_ingest(spark, base), cols) == _rows(transactions(spark, base), cols)


def test_streaming_summary_equals_batch(spark, base):
    cols = ["window_start", "store_id", "product_id", "category", "units_sold", "tx_count", "rolling_15m_units"]
    assert _rows(P.sales_window_summary_stream(spark, base), cols) == _rows(P.sales_window_summary(spark, base), cols)


def test_streaming_feeds_equal_batch(spark, base):
    w_cols = ["reading_id", "reading_time", "store_id", "weather_norm"]
    assert _rows(P.weather_feed_clean(spark, base), w_cols) == _rows(
        FD.clean_weather(table(spark, base, "weather_events")), w_cols)


def test_streaming_sliding_alerts_equal_batch(spark, base):
    from storepulse.plans import sales_reports

    cols = ["seq_no", "store_id", "rows_15m"]
    assert _rows(P.sliding_average_alerts_stream(spark, base), cols) == _rows(
        sales_reports.sliding_average_alerts(spark, base), cols)


def test_streaming_spike_and_dip_equals_batch(spark, base):
    cols = ["seq_no", "store_id", "value"]
    assert _rows(P.sales_anomaly_alerts_stream(spark, base), cols) == _rows(P.sales_anomaly_alerts(spark, base), cols)


def test_fanout_counts_each_sink(spark, base):
    counts = {r.sink: r.rows for r in P.sales_stream_fanout(spark, base).collect()}
    assert counts["transactions"] == transactions(spark, base).count()
    assert counts["summary"] == P.sales_window_summary(spark, base).count()
    assert counts["tiles"] == P.realtime_tiles(spark, base).count()


def test_window_edges_and_gaps(spark):
    # Sales made up for the test: one on a window edge, one late, one after a gap over an hour.
    t0 = dt.datetime(2026, 2, 1, 10, 0, 0)
    rows = [(1, t0, "S1", "P1", 1, 10.0, 10.0, t0), (2, t0 + dt.timedelta(minutes=5), "S1", "P1", 2, 5.0, 10.0,
                                                       t0 + dt.timedelta(minutes=5)),
            (3, t0 - dt.timedelta(hours=2), "S1", "P1", 1, 7.0, 7.0, t0 + dt.timedelta(minutes=6)),
            (4, t0 + dt.timedelta(hours=3), "S1", "P1", 1, 1.0, 1.0, t0 + dt.timedelta(hours=3))]
    tx = spark.createDataFrame(rows, "seq_no long, event_time timestamp, store_id string, product_id string, "
                                     "units_sold long, unit_price double, revenue double, enqueued_time timestamp"
                               ).withColumn("category", F.lit("C"))
    out = {r.window_start: r for r in SM.sales_window_summary(tx).collect()}
    edge = out[t0 + dt.timedelta(minutes=5)]
    assert edge.tx_count == 2 and edge.revenue == 17.0
    assert edge.prev_5m_revenue == 10.0 and edge.rolling_15m_revenue == 27.0
    after_gap = out[t0 + dt.timedelta(hours=3)]
    assert after_gap.prev_5m_revenue == 0.0 and after_gap.rolling_15m_units == 1


def test_restarted_sinks_neither_repeat_nor_lose_rows(spark, base):
    from storepulse.session import work_path
    from storepulse.sources.streams import read_stream
    from storepulse.streaming import jobs as SJ

    root = work_path(spark, "restart_test")
    products = table(spark, base, "products")
    for _ in range(2):
        SJ.start_transactions(read_stream(spark, base, "sale_events"), products, f"{root}/tx",
                              f"{root}/cp_tx").awaitTermination()
        SJ.start_archive(read_stream(spark, base, "sale_events"), f"{root}/raw", f"{root}/cp_raw").awaitTermination()
    cols = list(transactions(spark, base).columns)
    assert _rows(spark.read.parquet(f"{root}/tx"), cols) == _rows(transactions(spark, base), cols)
    assert spark.read.parquet(f"{root}/raw").count() == table(spark, base, "sale_events").count()


def test_zscore_rerun_inserts_nothing_more(spark, base):
    from storepulse.session import work_path

    alerts = work_path(spark, "zscore_rerun")
    first = P.zscore_alert_append(spark, base, alerts_dir=alerts)
    second = P.zscore_alert_append(spark, base, alerts_dir=alerts)
    key = ["alert_time", "store_id", "type"]
    assert _rows(first, key) == _rows(second, key)
    assert spark.read.parquet(alerts).count() == first.count()


def test_ids_stay_as_written_and_repeated_keys_take_the_last_value(spark, data_root):
    products = read_table(spark, f"{data_root}/sf0.001", "products")
    # Made-up messages with numeric ids and with a key given twice.
    body = '{"timestamp": "2026-02-10T10:00:00Z", "store_id": %s, "product_id": %s, "quantity": 1, "price": 2.0%s}'
    bodies = [body % ("12.0", "7.50", ""), body % ("12", '"P1"', ', "store_id": 1e2'), body % ("true", "-3", ""),
              body % ("12.0", "3", ', "more": {"store_id": 7, "list": [{"store_id": 1}]}, "note": "{ \\"store_id\\": 8"')]
    events = spark.createDataFrame([(i, 0, dt.datetime(2026, 2, 10, 10, 1), b) for i, b in enumerate(bodies)],
                                   "seq_no bigint, partition_id int, enqueued_time timestamp, body string")
    got = {r.seq_no: (r.store_id, r.product_id) for r in sales_transactions(events, products).collect()}
    assert got == {0: ("12.0", "7.50"), 1: ("1e2", "P1"), 2: ("True", "-3"), 3: ("12.0", "3")}


def test_spread_messages_are_parsed_before_the_last_shuffle(spark):
    """Whatever reads the transactions more than once takes them from that shuffle, without parsing again."""
    events = spark.createDataFrame([(1, 0, None, "{}")], "seq_no long, partition_id int, enqueued_time timestamp, body string")
    products = spark.createDataFrame([("P1", "Toys")], "product_id string, category string")
    plan = sales_transactions(events, products, 4)._jdf.queryExecution().executedPlan().toString().lower()
    assert 0 < plan.index("exchange hashpartitioning(seq_no") < plan.index("parsejson")
