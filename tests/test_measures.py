"""Card measures on small made-up inputs with hand-computed answers."""

from __future__ import annotations

import datetime as dt

from storepulse.operators.measures import etl_health_score, kpi_labels


def test_kpi_labels_formats_and_bands(spark):
    # Made-up region totals and day revenues for the test.
    kpis = spark.createDataFrame([("North", "A", 1_500_000.0, 5000), ("North", "B", 250_000.0, 1000),
                                  ("South", "A", 12_345.0, 100), ("East", "A", 999.994, 10)],
                                 "region string, category string, revenue_total double, order_total bigint")
    days = spark.createDataFrame([("S1", 110.0, 100.0), ("S2", 0.0, 0.0)],
                                 "store_id string, revenue_latest_day double, revenue_previous_day double")
    got = {r.region: r for r in kpi_labels(kpis, days).collect()}
    assert got["North"].revenue_text == "1.8M" and got["North"].aov_color == "#2ECC71"
    assert abs(got["North"].revenue_vs_target - 1.75) < 1e-12
    assert got["South"].revenue_text == "12.3K" and got["South"].aov_color == "#F39C12"
    assert got["East"].revenue_text == "999.99" and got["East"].aov_color == "#E74C3C"
    assert got["North"].dod_arrow == "▲ 10.0%"


def test_etl_health_score_points_and_status(spark):
    as_of = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    last = dt.datetime(2026, 2, 28, 23, 57)
    rows = [(last, f"S{i}", "C1", 10, 100.0) for i in range(3)] + [(last - dt.timedelta(days=40), "S9", "C2", 5, 50.0)]
    hourly = spark.createDataFrame(rows, "hour_timestamp timestamp, store_id string, category string, "
                                         "order_count bigint, total_revenue double")
    r = etl_health_score(hourly, as_of).first()
    assert r.rows_processed == 35 and r.aggregate_rows == 4 and r.freshness_min == 3
    assert r.active_stores == 4 and r.active_categories == 2
    assert abs(r.revenue_per_min - 300.0 / 43200) < 1e-12
    # 0.65 * 85 (3 minutes old) + 0.35 * min(100, 20 * 4 + 4 * 2) = 55.25 + 30.8 = 86.05 -> 86, Healthy.
    assert r.health_score == 86 and r.status == "Healthy"
