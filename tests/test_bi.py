"""BI-model jobs agree with their reference SQL in DuckDB."""

from __future__ import annotations

import pytest

from storepulse.plans import bi as P
from storepulse.plans import sql_orders as S
from tests.compare import assert_same, duck

CASES = [
    ("gold_hourly", P.gold_hourly, S.GOLD_HOURLY_SQL, ["event_date", "event_hour", "store_id", "category"]),
    ("gold_products", P.gold_products, S.GOLD_PRODUCTS_SQL, ["product_id"]),
    ("gold_customers", P.gold_customers, S.GOLD_CUSTOMERS_SQL, ["customer_id"]),
    ("gold_similarity", P.gold_similarity, S.GOLD_SIMILARITY_SQL, ["category", "similarity_bin"]),
    ("gold_access_monthly", P.gold_access_monthly, S.GOLD_ACCESS_MONTHLY_SQL, ["month_date", "role", "department", "status"]),
    ("core_kpis", P.core_kpis, S.CORE_KPIS_SQL, ["region", "category"]),
    ("holiday_uplift", P.holiday_uplift, S.HOLIDAY_UPLIFT_SQL, ["region"]),
    ("product_share", P.product_share, S.PRODUCT_SHARE_SQL, ["product_id"]),
    ("similarity_measures", P.similarity_measures, S.SIMILARITY_MEASURES_SQL, ["category"]),
    ("top_customers", P.top_customers, S.TOP_CUSTOMERS_SQL, ["customer_id"]),
    ("top_percentile_customers", P.top_percentile_customers, S.TOP_PERCENTILE_CUSTOMERS_SQL, ["customer_id"]),
    ("customer_rank", P.customer_rank, S.CUSTOMER_RANK_SQL, ["customer_id"]),
    ("access_measures", P.access_measures, S.ACCESS_MEASURES_SQL, ["department"]),
    ("access_growth", P.access_growth, S.ACCESS_GROWTH_SQL, ["month_date"]),
    ("rolling_revenue", P.rolling_revenue, S.ROLLING_REVENUE_SQL, ["store_id", "sale_date"]),
    ("period_to_date", P.period_to_date, S.PERIOD_TO_DATE_SQL, ["store_id", "sale_date"]),
    ("month_over_month", P.month_over_month, S.MONTH_OVER_MONTH_SQL, ["store_id", "sale_date"]),
    ("calendar_dimension", P.calendar_dimension, S.CALENDAR_DIMENSION_SQL, ["date"]),
    ("purchase_sessions", P.purchase_sessions, S.PURCHASE_SESSIONS_SQL, ["customer_id", "session_start"]),
    ("row_level_security", P.row_level_security, S.ROW_LEVEL_SECURITY_SQL, ["user_email", "region"]),
    ("visible_totals", P.visible_totals, S.VISIBLE_TOTALS_SQL, ["user_email"]),
    ("alert_kpi", P.alert_kpi, S.ALERT_KPI_SQL, ["alert_type"]),
    ("alert_measures", P.alert_measures, S.ALERT_MEASURES_SQL, ["store_id"]),
    ("alert_summary", P.alert_summary, S.ALERT_SUMMARY_SQL, ["alert_date", "alert_hour", "store_id", "alert_type", "severity"]),
    ("alert_value_bands", P.alert_value_bands, S.ALERT_VALUE_BANDS_SQL, None),
    ("alerts_by_region", P.alerts_by_region, S.ALERTS_BY_REGION_SQL, ["alert_date", "store_id", "alert_type", "severity"]),
    ("localize_times", P.localize_times, S.LOCALIZE_TIMES_SQL, ["source", "id"]),
    ("latest_ops_events", P.latest_ops_events, S.LATEST_OPS_EVENTS_SQL, ["kind", "id"]),
    ("denied_access", P.denied_access, S.DENIED_ACCESS_SQL, ["user_email"]),
    ("monitoring_summary", P.monitoring_summary, S.MONITORING_SUMMARY_SQL, ["event_type"]),
    ("basket_affinity", P.basket_affinity, S.BASKET_AFFINITY_SQL, ["product_a", "product_b"]),
    ("customer_retention", P.customer_retention, S.CUSTOMER_RETENTION_SQL, ["cohort_month", "month_offset"]),
    ("sales_overview_page", P.sales_overview_page, S.SALES_OVERVIEW_PAGE_SQL, ["region", "category"]),
    ("star_model_refresh", P.star_model_refresh, S.STAR_MODEL_REFRESH_SQL, ["from_column", "to_column"]),
]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def base(request, data_root, odd_dir):
    return odd_dir if request.param == "odd" else f"{data_root}/{request.param}"


@pytest.mark.parametrize("name,job,sql,key", CASES, ids=[c[0] for c in CASES])
def test_bi_job_matches_reference_sql(spark, base, name, job, sql, key):
    assert_same(job(spark, base), duck(base), sql, key)
