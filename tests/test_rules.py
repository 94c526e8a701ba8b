"""Edge cases of order, session and audit rules on made-up rows."""

from __future__ import annotations

import datetime as dt

from storepulse.operators.measures import purchase_sessions
from storepulse.operators.validation import ingest_web_orders
from storepulse.operators import reports as R


def test_web_order_rules_in_order(spark):
    t = dt.datetime(2026, 2, 1, 9)
    rows = [(1, "S001", "P1", 2, 5.005, t, None), (2, " ", "P1", 1, 1.0, t, "Toys"),
            (3, "S001", "P1", 100001, 1.0, t, "Toys"), (4, "S001", "P1", 1, -1.0, t, "Toys"),
            (5, "S001", "P1", 0, 7.5, t, "Toys")]
    df = spark.createDataFrame(rows, "order_ref long, store_id string, product_id string, quantity int, "
                                     "revenue double, event_time timestamp, category string")
    got = {r.order_ref: r for r in ingest_web_orders(df).collect()}
    assert [got[i].reason for i in range(1, 6)] == ["ok", "missing_id", "bad_quantity", "bad_revenue", "ok"]
    assert got[1].unit_price == 2.5 and got[1].category == "Unknown"
    assert got[5].unit_price == 7.5


def test_session_gap_boundary(spark):
    t = dt.datetime(2026, 2, 1, 9)
    rows = [(1, 10, t, "C1", "S1", 1, 10.0, None), (2, 11, t + dt.timedelta(minutes=30), "C1", "S2", 1, 10.0, 0.5),
            (3, 12, t + dt.timedelta(minutes=60, seconds=1), "C1", "S1", 2, 5.0, None),
            (3, 12, t + dt.timedelta(minutes=60, seconds=1), "C1", "S1", 2, 5.0, None)]
    df = spark.createDataFrame(rows, "line_id long, order_id long, order_time timestamp, customer_id string, "
                                     "store_id string, quantity int, unit_price double, discount double")
    got = sorted(purchase_sessions(df).collect(), key=lambda r: r.session_start)
    assert [(r.lines, r.orders, r.stores) for r in got] == [(2, 2, 2), (1, 1, 1)]
    assert got[0].revenue == 15.0 and got[1].revenue == 10.0


def test_audit_checks(spark):
    as_of = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    days = [dt.datetime(2026, 2, d, 12) for d in range(1, 29)]
    tx = spark.createDataFrame([(i, d, 20.0) for i, d in enumerate(days)],
                               "seq_no long, event_time timestamp, revenue double")
    orphans = spark.createDataFrame([(1, True, False)], "seq_no long, missing_store boolean, missing_product boolean")
    growth = spark.createDataFrame([("ALL", 1, 5.0)], "region string, date_rank int, dod_growth_pct double")
    got = {r.check_name: r for r in R.data_audit(tx, orphans, growth, as_of, dt.date(2026, 2, 1),
                                                 dt.date(2026, 3, 1)).collect()}
    assert got["days_covered"].value == 28 and got["days_covered"].passed
    assert got["avg_order"].passed and got["dod_growth"].passed
    assert not got["orphan_stores"].passed and got["orphan_products"].passed
    assert got["freshness_minutes"].value == 720 and not got["freshness_minutes"].passed
