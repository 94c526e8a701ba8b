"""Reports over the transactions table agree with their reference SQL in DuckDB."""

from __future__ import annotations

import pytest

from storepulse.plans import sales_reports as P
from storepulse.plans import sql_transactions as S
from storepulse.plans.common import transactions
from tests.compare import assert_same, duck

CASES = [
    ("transactions", lambda s, b: transactions(s, b), S.with_tx("SELECT * FROM tx"), ["seq_no"]),
    ("latest_sales", P.latest_sales, S.LATEST_SALES_SQL, ["seq_no"]),
    ("ingest_health", P.ingest_health, S.INGEST_HEALTH_SQL, ["time_bucket"]),
    ("product_performance", P.product_performance, S.PRODUCT_PERFORMANCE_SQL, ["product_id", "category"]),
    ("store_comparison", P.store_comparison, S.STORE_COMPARISON_SQL, ["store_id", "sale_date", "sale_hour"]),
    ("weather_impact", P.weather_impact, S.WEATHER_IMPACT_SQL, ["weather", "temp_range", "store_id", "category"]),
    ("product_sales_daily", P.product_sales_daily, S.PRODUCT_SALES_DAILY_SQL, ["product_id", "region", "city", "sale_date"]),
    ("regional_summary", P.regional_summary, S.REGIONAL_SUMMARY_SQL, ["region", "city", "sale_date"]),
    ("performance_metrics", P.performance_metrics, S.PERFORMANCE_METRICS_SQL, ["metric_date", "metric_hour"]),
    ("latency_profile", P.latency_profile, S.LATENCY_PROFILE_SQL, None),
    ("store_hour_breakdown", P.store_hour_breakdown, S.STORE_HOUR_BREAKDOWN_SQL, ["window_start", "store_id"]),
    ("kpi_snapshot", P.kpi_snapshot, S.KPI_SNAPSHOT_SQL, None),
    ("top_stores", P.top_stores, S.TOP_STORES_SQL, ["store_id"]),
    ("sales_rollup", P.sales_rollup, S.SALES_ROLLUP_SQL, ["level", "store_id", "category"]),
    ("hot_holiday_sales", P.hot_holiday_sales, S.HOT_HOLIDAY_SALES_SQL, ["store_id", "category"]),
    ("top_products", P.top_products, S.TOP_PRODUCTS_SQL, ["product_id"]),
    ("top_transactions", P.top_transactions, S.TOP_TRANSACTIONS_SQL, ["seq_no"]),
    ("daily_profile", P.daily_profile, S.DAILY_PROFILE_SQL, ["sale_date"]),
    ("sales_distribution", P.sales_distribution, S.SALES_DISTRIBUTION_SQL, ["dimension", "value"]),
    ("derive_products", P.derive_products, S.DERIVE_PRODUCTS_SQL, ["product_id", "category"]),
    ("region_store_totals", P.region_store_totals, S.REGION_STORE_TOTALS_SQL, ["region", "store_id"]),
    ("daily_revenue_trend", P.daily_revenue_trend, S.DAILY_REVENUE_TREND_SQL, ["sale_date", "store_id", "category"]),
    ("day_over_day_growth", P.day_over_day_growth, S.DAY_OVER_DAY_GROWTH_SQL, ["region", "sale_date"]),
    ("hourly_surge", P.hourly_surge, S.HOURLY_SURGE_SQL, ["sale_date", "hr"]),
    ("latest_day_growth", P.latest_day_growth, S.LATEST_DAY_GROWTH_SQL, ["store_id"]),
    ("holiday_flag", P.holiday_flag, S.HOLIDAY_FLAG_SQL, ["seq_no"]),
    ("sales_by_region", P.sales_by_region, S.SALES_BY_REGION_SQL, ["seq_no"]),
    ("orphan_facts", P.orphan_facts, S.ORPHAN_FACTS_SQL, ["seq_no"]),
    ("sliding_average_alerts", P.sliding_average_alerts, S.SLIDING_AVERAGE_ALERTS_SQL, ["seq_no"]),
    ("training_aggregate", P.training_aggregate, S.TRAINING_AGGREGATE_SQL, ["date", "hour", "store_id", "product_id", "category"]),
    ("price_drift", P.price_drift, S.PRICE_DRIFT_SQL, ["category"]),
]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def base(request, data_root, odd_dir):
    return odd_dir if request.param == "odd" else f"{data_root}/{request.param}"


@pytest.mark.parametrize("name,job,sql,key", CASES, ids=[c[0] for c in CASES])
def test_report_matches_reference_sql(spark, base, name, job, sql, key):
    assert_same(job(spark, base), duck(base), sql, key)
