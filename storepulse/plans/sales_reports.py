"""Report jobs over the transactions table, bound to a folder of tables.

Each function takes ``(spark, tables_dir)`` plus optional parameters and
returns the report. ``as_of`` defaults to the end of the sales period.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storepulse.operators import reports as R
from storepulse.plans.common import DEFAULT_AS_OF, table, transactions
from storepulse.session import work_path

HOLIDAYS = (date(2026, 2, 16), date(2026, 2, 17), date(2026, 2, 18), date(2026, 2, 19))


def latest_sales(spark: SparkSession, base: str, n: int = 1000) -> DataFrame:
    """Newest ``n`` sales for the live feed page."""
    return R.latest_sales(transactions(spark, base), n)


def ingest_health(spark: SparkSession, base: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Five-minute ingest health buckets over the last 24 hours."""
    return R.ingest_health(transactions(spark, base), as_of)


def product_performance(spark: SparkSession, base: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Product performance over the last 24 hours."""
    return R.product_performance(transactions(spark, base), as_of)


def store_comparison(spark: SparkSession, base: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Store comparison over the last 7 days by date and hour."""
    return R.store_comparison(transactions(spark, base), as_of)


def weather_impact(spark: SparkSession, base: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Sales by weather, temperature band, store and category over the last 7 days."""
    return R.weather_impact(transactions(spark, base), as_of)


def product_sales_daily(spark: SparkSession, base: str) -> DataFrame:
    """Daily product sales by region and city."""
    return R.product_sales_daily(transactions(spark, base), table(spark, base, "products"),
                                 table(spark, base, "stores"))


def regional_summary(spark: SparkSession, base: str) -> DataFrame:
    """Daily regional summary per region and city."""
    return R.regional_summary(transactions(spark, base), table(spark, base, "stores"))


def performance_metrics(spark: SparkSession, base: str) -> DataFrame:
    """Hourly ingest performance metrics."""
    return R.performance_metrics(transactions(spark, base))


def daily_throughput(spark: SparkSession, base: str) -> DataFrame:
    """Daily throughput from the hourly performance metrics."""
    return R.daily_throughput(R.performance_metrics(transactions(spark, base)))


def latency_profile(spark: SparkSession, base: str) -> DataFrame:
    """Exact ingest-lag profile."""
    return R.latency_profile(transactions(spark, base))


def approx_latency_profile(spark: SparkSession, base: str) -> DataFrame:
    """One-pass approximate ingest-lag profile."""
    return R.approx_latency_profile(transactions(spark, base))


def store_hour_breakdown(spark: SparkSession, base: str) -> DataFrame:
    """Hourly store totals with the categories sold."""
    return R.store_hour_breakdown(transactions(spark, base))


def realtime_top_groups(spark: SparkSession, base: str, as_of: datetime = DEFAULT_AS_OF,
                        out_dir: str | None = None) -> DataFrame:
    """Top 100 groups of the last five minutes; each row is also written as a JSON push message with ``as_of``."""
    top = R.realtime_top_groups(transactions(spark, base), as_of)
    messages = top.select(F.to_json(F.struct(F.lit(as_of).cast("timestamp").alias("as_of"), *top.columns)).alias("value"))
    messages.coalesce(1).write.mode("overwrite").text(out_dir or work_path(spark, "top_groups_feed"))
    return top


def kpi_snapshot(spark: SparkSession, base: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """One-row KPI card of the last 60 minutes."""
    return R.kpi_snapshot(transactions(spark, base), as_of)


def top_stores(spark: SparkSession, base: str, as_of: datetime = DEFAULT_AS_OF, n: int = 5) -> DataFrame:
    """Best stores by revenue over the last 24 hours."""
    return R.top_stores(transactions(spark, base), as_of, n)


def sales_rollup(spark: SparkSession, base: str) -> DataFrame:
    """Benchmark rollup: overall, by store and by category."""
    return R.sales_rollup(transactions(spark, base))


def hot_holiday_sales(spark: SparkSession, base: str) -> DataFrame:
    """Benchmark filter: holiday sales above 30 degrees per store and category."""
    return R.hot_holiday_sales(transactions(spark, base))


def top_products(spark: SparkSession, base: str, n: int = 10) -> DataFrame:
    """Best-selling products with catalogue names."""
    return R.top_products(transactions(spark, base), table(spark, base, "products"), n)


def top_transactions(spark: SparkSession, base: str, floor: float = 10.0, n: int = 100) -> DataFrame:
    """Largest individual sales above a revenue floor."""
    return R.top_transactions(transactions(spark, base), floor, n)


def daily_profile(spark: SparkSession, base: str) -> DataFrame:
    """Daily sales profile with an unrealistic-order flag."""
    return R.daily_profile(transactions(spark, base))


def sales_distribution(spark: SparkSession, base: str) -> DataFrame:
    """Sales distribution by category, hour and weather."""
    return R.sales_distribution(transactions(spark, base))


def derive_products(spark: SparkSession, base: str) -> DataFrame:
    """Product dimension rebuilt from the facts."""
    return R.derive_products(transactions(spark, base))


def region_store_totals(spark: SparkSession, base: str) -> DataFrame:
    """Totals per region and store."""
    return R.region_store_totals(transactions(spark, base), table(spark, base, "stores"))


def daily_revenue_trend(spark: SparkSession, base: str) -> DataFrame:
    """Daily revenue per store and category with previous trading day growth."""
    return R.daily_revenue_trend(transactions(spark, base))


def day_over_day_growth(spark: SparkSession, base: str, floor: float = 100.0) -> DataFrame:
    """Day-over-day growth by region and overall."""
    return R.day_over_day_growth(transactions(spark, base), table(spark, base, "stores"), floor)


def hourly_surge(spark: SparkSession, base: str) -> DataFrame:
    """Hours whose revenue surges above the day's mean."""
    return R.hourly_surge(transactions(spark, base))


def price_drift(spark: SparkSession, base: str, baseline_end: date = date(2026, 2, 21),
                recent_start: datetime = datetime.fromisoformat("2026-02-28T12:00:00+00:00")) -> DataFrame:
    """Unit-price drift per category."""
    return R.price_drift(transactions(spark, base), baseline_end, recent_start)


def latest_day_growth(spark: SparkSession, base: str) -> DataFrame:
    """Latest day against the calendar day before, per store."""
    return R.latest_day_growth(transactions(spark, base))


def holiday_flag(spark: SparkSession, base: str, holidays=HOLIDAYS) -> DataFrame:
    """Holiday flag per sale from the holiday list."""
    return R.holiday_flag(transactions(spark, base), holidays)


def sales_by_region(spark: SparkSession, base: str) -> DataFrame:
    """Sales enriched with store attributes."""
    return R.sales_by_region(transactions(spark, base), table(spark, base, "stores"))


def orphan_facts(spark: SparkSession, base: str) -> DataFrame:
    """Sales whose store or product is missing from the dimensions."""
    return R.orphan_facts(transactions(spark, base), table(spark, base, "stores"), table(spark, base, "products"))


def sliding_average_alerts(spark: SparkSession, base: str, span_seconds: int = 900,
                           threshold: float = 500.0) -> DataFrame:
    """Sales whose store's trailing 15-minute mean revenue exceeds the threshold."""
    return R.sliding_average_alerts(transactions(spark, base), span_seconds, threshold)


def training_aggregate(spark: SparkSession, base: str, as_of: datetime = DEFAULT_AS_OF,
                       out_dir: str | None = None) -> DataFrame:
    """Hourly training table of the last 90 days, overwriting the training table."""
    path = out_dir or work_path(spark, "training_table")
    R.training_aggregate(transactions(spark, base), as_of).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def data_audit(spark: SparkSession, base: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Final pass / fail data audit."""
    tx = transactions(spark, base)
    stores, products = table(spark, base, "stores"), table(spark, base, "products")
    return R.data_audit(tx, R.orphan_facts(tx, stores, products), R.day_over_day_growth(tx, stores), as_of,
                        date(2026, 2, 1), date(2026, 3, 1))


def promotion_attribution(spark: SparkSession, base: str) -> DataFrame:
    """Promotion rules each sale matches, with the best discount and quantity boost."""
    from storepulse.operators.promotions import attribute_promotions

    return attribute_promotions(transactions(spark, base), table(spark, base, "promotion_rules"))
