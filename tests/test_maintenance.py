"""Maintenance and export jobs against reference SQL, plus partition behaviour."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from storepulse.operators import maintenance as MT
from storepulse.plans import exports as X
from storepulse.plans import maintenance as P
from storepulse.plans import sql_maintenance as S
from storepulse.plans.common import transactions
from tests.compare import assert_same, duck

CASES = [
    ("conditional_update", P.conditional_update, S.CONDITIONAL_UPDATE_SQL, ["seq_no"]),
    ("delete_where_not_in", P.delete_where_not_in, S.DELETE_WHERE_NOT_IN_SQL, ["seq_no"]),
    ("downsample_days", P.downsample_days, S.DOWNSAMPLE_DAYS_SQL, ["sale_date"]),
    ("replace_days", P.replace_days, S.REPLACE_DAYS_SQL, ["seq_no"]),
    ("retention_purge", P.retention_purge, S.RETENTION_PURGE_SQL, ["table_name"]),
    ("publish_dimensions", X.publish_dimensions, S.PUBLISH_DIMENSIONS_SQL, ["lookup", "value"]),
]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def base(request, data_root, odd_dir):
    return odd_dir if request.param == "odd" else f"{data_root}/{request.param}"


@pytest.mark.parametrize("name,job,sql,key", CASES, ids=[c[0] for c in CASES])
def test_maintenance_job_matches_reference_sql(spark, base, name, job, sql, key):
    assert_same(job(spark, base), duck(base), sql, key)


def test_null_in_not_in_list_keeps_every_row(spark):
    from datetime import date, datetime

    from storepulse.operators.maintenance import deletable

    tx = spark.createDataFrame([(1, datetime(2026, 2, 14, 9), "P1", 1, 2.0), (2, datetime(2026, 2, 14, 9), None, 1, 2.0)],
                               "seq_no long, event_time timestamp, product_id string, units_sold long, revenue double")
    with_null = spark.createDataFrame([("P9", 10.0), (None, 10.0)], "product_id string, base_price double")
    without = spark.createDataFrame([("P9", 10.0)], "product_id string, base_price double")
    assert deletable(tx, with_null, date(2026, 2, 14), 5.0, 4.0).where("_delete").count() == 0
    assert [r.seq_no for r in deletable(tx, without, date(2026, 2, 14), 5.0, 4.0).where("_delete").collect()] == [1]


def test_message_payloads_round_trip(spark, base):
    msgs = {r.seq_no: r for r in X.sales_message_export(spark, base).collect()}
    tx = {r.seq_no: r for r in transactions(spark, base).collect()}
    assert set(msgs) == set(tx)
    for seq, row in list(tx.items())[:500]:
        m = msgs[seq]
        assert m.message_key == row.store_id
        body = json.loads(m.payload)
        assert set(body) == set(row.asDict())
        assert body["revenue"] == row.revenue and body["weather"] == row.weather
        assert body["event_time"].endswith("Z")
        assert ("temperature" in body) and (body["temperature"] is None) == (row.temperature is None)


def test_purge_keeps_what_is_not_older_than_the_cutoff(spark):
    rows = [(i, dt.datetime(2026, 1, 1) + dt.timedelta(hours=6 * i)) for i in range(12)] + [(99, None)]
    events = spark.createDataFrame(rows, "id int, event_time timestamp").withColumn("day", F.to_date("event_time"))
    events.write.partitionBy("day").format("parquet").saveAsTable("purge_test")
    MT.purge_expired(spark, "purge_test", "day", dt.datetime(2026, 1, 2, 12), "event_time")
    assert sorted(r.id for r in spark.table("purge_test").collect()) == [6, 7, 8, 9, 10, 11, 99]
    days = {r[0] for r in spark.sql("SHOW PARTITIONS purge_test").collect()}
    assert "day=2026-01-01" not in days and "day=2026-01-02" in days


def test_changes_reach_the_live_table(spark, tmp_path):
    """Readers of the catalog table find new rows in changed days, old rows elsewhere, and no emptied day."""
    start = dt.datetime(2026, 2, 14, 9)
    # Made-up sales of three days; the first day has only a small sale, the last one an implausible lag.
    rows = [(1, start, "P1", 1, 2.0, 3), (2, start + dt.timedelta(days=1), "P1", 5, 2.0, 4), (3, start + dt.timedelta(days=2), "P1", 1, 2.0, -7)]
    tx = spark.createDataFrame(rows, "seq_no long, event_time timestamp, product_id string, units_sold long, revenue double, "
                                     "ingest_lag_seconds long").withColumn("event_date", F.to_date("event_time"))
    listed = spark.createDataFrame([("P9", 10.0)], "product_id string, base_price double")
    with MT.maintained_table(tx, "event_date", f"{tmp_path}/tx") as name:
        P.rewrite_lags(spark, name, f"{tmp_path}/lags")
        assert {r.seq_no: r.ingest_lag_seconds for r in spark.table(name).collect()} == {1: 3, 2: 4, 3: 3}
        gone = P.delete_small_sales(spark, name, listed, start.date(), 5.0, 4.0, f"{tmp_path}/rest")
        assert [r.seq_no for r in gone.collect()] == [1]
        assert sorted(r.seq_no for r in spark.table(name).collect()) == [2, 3]
        assert [r[0] for r in spark.sql(f"SHOW PARTITIONS {name}").collect()] == ["event_date=2026-02-15", "event_date=2026-02-16"]
    assert not spark.catalog.tableExists(name)
