"""BI-model jobs: gold tables, measures, calendar, access governance and security.

Jobs that the BI model persists (gold tables) also write their table under
``out_dir`` when one is given.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storepulse.operators import alerts as A
from storepulse.operators import gold as G
from storepulse.operators import measures as M
from storepulse.operators import reports as R
from storepulse.operators import shopping as S
from storepulse.plans.common import DEFAULT_AS_OF, table, transactions
from storepulse.session import work_path


def _lines(spark: SparkSession, base: str) -> DataFrame:
    return G.order_lines(table(spark, base, "pos_orders"), table(spark, base, "stores"), table(spark, base, "products"))


def _hourly(spark: SparkSession, base: str) -> DataFrame:
    return G.gold_hourly(_lines(spark, base))


def _customers(spark: SparkSession, base: str) -> DataFrame:
    return G.gold_customers(_lines(spark, base))


def _written(df: DataFrame, path: str, partition_by: str | None = None) -> DataFrame:
    """Write a gold table; partitioned tables are range-partitioned on the partition column first,
    so each partition gets few files while a large partition still spreads over several tasks."""
    if partition_by:
        parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
        df.repartitionByRange(parts, partition_by).write.mode("overwrite").partitionBy(partition_by).parquet(path)
    else:
        df.write.mode("overwrite").parquet(path)
    out = df.sparkSession.read.parquet(path)
    return out.select(*df.columns)


def gold_hourly(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Write and return the gold hourly table, partitioned by event date."""
    path = out_dir or work_path(spark, "gold_hourly")
    return _written(_hourly(spark, base), path, "event_date")


def gold_products(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Write and return the gold product table."""
    path = out_dir or work_path(spark, "gold_products")
    return _written(G.gold_products(_lines(spark, base)), path)


def gold_customers(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Write and return the gold customer table."""
    path = out_dir or work_path(spark, "gold_customers")
    return _written(_customers(spark, base), path)


def gold_similarity(spark: SparkSession, base: str) -> DataFrame:
    """Gold similarity table."""
    return G.gold_similarity(_lines(spark, base))


def gold_access_monthly(spark: SparkSession, base: str) -> DataFrame:
    """Gold monthly access table."""
    return G.gold_access_monthly(table(spark, base, "access_grants"))


def star_model_refresh(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Write all tables of the BI model and report keys without a partner in its relationships."""
    root = out_dir or work_path(spark, "star_model")
    lines, grants = _lines(spark, base), table(spark, base, "access_grants")
    hourly = _written(G.gold_hourly(lines), f"{root}/hourly", "event_date")
    others = {
        "products": G.gold_products(lines),
        "customers": G.gold_customers(lines),
        "similarity": G.gold_similarity(lines),
        "access_monthly": G.gold_access_monthly(grants),
        "calendar": M.calendar_dimension(table(spark, base, "pos_orders")),
        "access_rights": grants,
        "security": G.active_region_grants(grants),
    }
    model = {"hourly": hourly} | {name: _written(df, f"{root}/{name}") for name, df in others.items()}
    return G.check_relationships(model)


def sales_overview_page(spark: SparkSession, base: str, start_date: date = date(2026, 2, 22),
                        end_date: date = date(2026, 2, 28)) -> DataFrame:
    """Figures of the overview page for every choice of region and category; only the needed days are read."""
    first, after = S.overview_span(start_date, end_date)
    orders = table(spark, base, "pos_orders").where(
        (F.col("order_time") >= F.lit(first).cast("timestamp")) & (F.col("order_time") < F.lit(after).cast("timestamp")))
    lines = G.order_lines(orders, table(spark, base, "stores"), table(spark, base, "products"))
    return S.sales_overview(lines, start_date, end_date)


def basket_affinity(spark: SparkSession, base: str) -> DataFrame:
    """Product pairs bought together."""
    return S.basket_affinity(table(spark, base, "pos_orders"))


def customer_retention(spark: SparkSession, base: str) -> DataFrame:
    """Monthly customer cohorts."""
    return S.customer_retention(table(spark, base, "pos_orders"))


def core_kpis(spark: SparkSession, base: str) -> DataFrame:
    """Core KPIs by region and category."""
    lines = _lines(spark, base)
    return M.core_kpis(G.gold_hourly(lines), lines)


def holiday_uplift(spark: SparkSession, base: str) -> DataFrame:
    """Holiday uplift per region."""
    return M.holiday_uplift(_hourly(spark, base))


def product_share(spark: SparkSession, base: str) -> DataFrame:
    """Product revenue shares."""
    return M.product_share(G.gold_products(_lines(spark, base)))


def similarity_measures(spark: SparkSession, base: str) -> DataFrame:
    """Similarity card measures per category."""
    return M.similarity_measures(G.gold_similarity(_lines(spark, base)))


def top_customers(spark: SparkSession, base: str, n: int = 5) -> DataFrame:
    """Top spenders, ties kept."""
    return M.top_customers(_customers(spark, base), n)


def top_percentile_customers(spark: SparkSession, base: str, p: float = 0.95) -> DataFrame:
    """Customers at or above the exclusive 95th spend percentile."""
    return M.top_percentile_customers(_customers(spark, base), p)


def customer_rank(spark: SparkSession, base: str) -> DataFrame:
    """Dense spend rank of every customer (total spend as in the gold customer table)."""
    return M.customer_rank(G.customer_spend(_lines(spark, base)))


def kpi_labels(spark: SparkSession, base: str) -> DataFrame:
    """Card labels per region."""
    lines = _lines(spark, base)
    return M.kpi_labels(M.core_kpis(G.gold_hourly(lines), lines), R.latest_day_growth(transactions(spark, base)))


def etl_health_score(spark: SparkSession, base: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """One-row ETL health card."""
    return M.etl_health_score(_hourly(spark, base), as_of)


def access_measures(spark: SparkSession, base: str) -> DataFrame:
    """Access governance measures per department."""
    return M.access_measures(table(spark, base, "access_grants"))


def access_growth(spark: SparkSession, base: str) -> DataFrame:
    """Monthly access growth."""
    return M.access_growth(table(spark, base, "access_grants"))


def rolling_revenue(spark: SparkSession, base: str) -> DataFrame:
    """Trailing 7- and 30-day revenue per store."""
    return M.rolling_revenue(_lines(spark, base))


def period_to_date(spark: SparkSession, base: str) -> DataFrame:
    """Month- and year-to-date revenue per store."""
    return M.period_to_date(_lines(spark, base))


def month_over_month(spark: SparkSession, base: str) -> DataFrame:
    """Month-to-date against the same span of the previous month."""
    return M.month_over_month(_lines(spark, base))


def calendar_dimension(spark: SparkSession, base: str) -> DataFrame:
    """Calendar dimension over the order history."""
    return M.calendar_dimension(table(spark, base, "pos_orders"))


def approx_daily_customers(spark: SparkSession, base: str) -> DataFrame:
    """Approximate daily distinct customers per region."""
    return M.approx_daily_customers(table(spark, base, "pos_orders"), table(spark, base, "stores"))


def purchase_sessions(spark: SparkSession, base: str, gap_seconds: int = 1800) -> DataFrame:
    """Shopping sessions per customer."""
    return M.purchase_sessions(table(spark, base, "pos_orders"), gap_seconds)


def store_day_features(spark: SparkSession, base: str) -> DataFrame:
    """Daily store feature table."""
    return M.store_day_features(table(spark, base, "pos_orders"), table(spark, base, "stores"))


def row_level_security(spark: SparkSession, base: str) -> DataFrame:
    """Rows and revenue of the gold hourly table each user may see."""
    return M.row_level_security(_hourly(spark, base), table(spark, base, "access_grants"))


def visible_totals(spark: SparkSession, base: str) -> DataFrame:
    """Transactions and revenue each user may see through their store lists."""
    return M.visible_totals(table(spark, base, "access_grants"), transactions(spark, base))


def alert_kpi(spark: SparkSession, base: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Alert KPI card of the last 24 hours."""
    return A.alert_kpi(table(spark, base, "alert_log"), as_of)


def alert_measures(spark: SparkSession, base: str) -> DataFrame:
    """Alert card measures per store."""
    return A.alert_measures(table(spark, base, "alert_log"))


def alert_summary(spark: SparkSession, base: str) -> DataFrame:
    """Alert summary by date, hour, store, type and severity."""
    return A.alert_summary(table(spark, base, "alert_log"))


def alert_value_bands(spark: SparkSession, base: str) -> DataFrame:
    """Alert value bands."""
    return A.alert_value_bands(table(spark, base, "alert_log"))


def alerts_by_region(spark: SparkSession, base: str) -> DataFrame:
    """Daily alert statistics per store and region."""
    return A.alerts_by_region(table(spark, base, "alert_log"), table(spark, base, "stores"))


def localize_times(spark: SparkSession, base: str) -> DataFrame:
    """Alert and audit times in UTC and UTC+7."""
    return A.localize_times(table(spark, base, "alert_log"), table(spark, base, "access_log"))


def latest_ops_events(spark: SparkSession, base: str) -> DataFrame:
    """Newest monitoring events and audit rows."""
    return A.latest_ops_events(table(spark, base, "monitor_log"), table(spark, base, "access_log"))


def denied_access(spark: SparkSession, base: str) -> DataFrame:
    """Denied access per user."""
    return A.denied_access(table(spark, base, "access_log"))


def monitoring_summary(spark: SparkSession, base: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Model monitoring summary of the last 7 days."""
    return A.monitoring_summary(table(spark, base, "monitor_log"), as_of)
