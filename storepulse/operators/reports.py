"""Dashboard and diagnostic reports over the transactions table (``tx``).

Each function takes ``tx`` (and dimensions or a reporting instant where
needed) and returns the report as a DataFrame. Filters on ``event_time``
come first so they reach the scan; rollups aggregate to a small grain before
any join or re-aggregation.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storepulse.functions.numeric import to_decimal
from storepulse.functions.times import floor_to
from storepulse.operators.ingest import TX_COLUMNS
from storepulse.operators.windows import trailing_time_window
from storepulse.sources.tables import sized_broadcast


def ts_lit(value: datetime) -> Column:
    return F.lit(value).cast("timestamp")


def since(df: DataFrame, col: str, as_of: datetime, seconds: int) -> DataFrame:
    """Rows with ``col >= as_of - seconds`` (no upper bound)."""
    return df.where(F.col(col) >= ts_lit(as_of) - F.make_dt_interval(secs=F.lit(seconds)))


def _sale_date() -> Column:
    return F.to_date("event_time")


def _top(df: DataFrame, order: Sequence[Column], n: int) -> DataFrame:
    """Top ``n`` rows by ``order`` plus ``rank_no`` (1 = first); ties must be broken in ``order``."""
    top = df.orderBy(*order).limit(n)
    return top.withColumn("rank_no", F.row_number().over(Window.orderBy(*order)))


def latest_sales(tx: DataFrame, n: int = 1000) -> DataFrame:
    """The ``n`` newest transactions, ties by greater sequence number, with ``rank_no``."""
    order = [F.col("event_time").desc(), F.col("seq_no").desc()]
    return _top(tx, order, n).select("rank_no", *TX_COLUMNS)


def ingest_health(tx: DataFrame, as_of: datetime) -> DataFrame:
    """Five-minute buckets of the last 24 hours: latency, activity, revenue and a status."""
    lag = F.abs(F.col("ingest_lag_seconds"))
    out = (since(tx, "event_time", as_of, 86_400)
           .groupBy(floor_to(F.col("event_time"), 300).alias("time_bucket"))
           .agg(F.count("*").alias("events_processed"),
                F.avg(lag).cast("double").alias("avg_latency_seconds"),
                F.max(lag).alias("max_latency_seconds"), F.min(lag).alias("min_latency_seconds"),
                F.countDistinct("store_id").alias("active_stores"),
                F.countDistinct("product_id").alias("active_products"),
                F.countDistinct("category").alias("active_categories"),
                F.sum("revenue").alias("total_revenue")))
    status = (F.when(F.col("avg_latency_seconds") < 5, "Healthy")
               .when(F.col("avg_latency_seconds") < 15, "Warning").otherwise("Critical"))
    return out.withColumn("ingest_status", status)


def product_performance(tx: DataFrame, as_of: datetime) -> DataFrame:
    """Per product and category over the last 24 hours: totals, price range, revenue spread, reach."""
    return (since(tx, "event_time", as_of, 86_400)
            .groupBy("product_id", "category")
            .agg(F.count("*").alias("total_transactions"), F.sum("units_sold").alias("total_units"),
                 F.sum("revenue").alias("total_revenue"), F.avg("unit_price").alias("avg_price"),
                 F.min("unit_price").alias("min_price"), F.max("unit_price").alias("max_price"),
                 F.stddev_samp("revenue").alias("revenue_stddev"),
                 F.countDistinct("store_id").alias("stores_selling"),
                 F.min("event_time").alias("first_sale"), F.max("event_time").alias("last_sale")))


def store_comparison(tx: DataFrame, as_of: datetime) -> DataFrame:
    """Per store, date and hour over the last 7 days: totals, reach, temperature, holiday sales."""
    return (since(tx, "event_time", as_of, 7 * 86_400)
            .groupBy("store_id", _sale_date().alias("sale_date"), F.hour("event_time").alias("sale_hour"))
            .agg(F.count("*").alias("transactions"), F.sum("units_sold").alias("units_sold"),
                 F.sum("revenue").alias("revenue"), F.avg("unit_price").alias("avg_price"),
                 F.countDistinct("product_id").alias("unique_products"),
                 F.countDistinct("category").alias("unique_categories"),
                 F.avg("temperature").alias("avg_temperature"),
                 F.count_if(F.col("holiday") == 1).alias("holiday_transactions")))


def temperature_band(t: Column) -> Column:
    """Cold below 20 °C, Warm below 30 °C, else Hot (a NULL reading lands in Hot)."""
    return F.when(t < 20, "Cold (<20C)").when(t < 30, "Warm (20-30C)").otherwise("Hot (>30C)")


def weather_impact(tx: DataFrame, as_of: datetime) -> DataFrame:
    """Last 7 days by weather, temperature band, store and category."""
    return (since(tx, "event_time", as_of, 7 * 86_400)
            .groupBy("weather", temperature_band(F.col("temperature")).alias("temp_range"), "store_id", "category")
            .agg(F.count("*").alias("transactions"), F.sum("revenue").alias("total_revenue"),
                 F.avg("revenue").alias("avg_revenue_per_tx"),
                 F.avg("units_sold").cast("double").alias("avg_units_per_tx")))


def product_sales_daily(tx: DataFrame, products: DataFrame, stores: DataFrame) -> DataFrame:
    """Daily sales per product, region and city; sales of unknown products or stores drop out."""
    daily = (tx.groupBy("product_id", "store_id", _sale_date().alias("sale_date"))
               .agg(F.count("*").alias("n"), F.sum("units_sold").alias("u"), F.sum("revenue").alias("r"),
                    F.sum("unit_price").alias("p")))
    prod = sized_broadcast(products.select("product_id", "product_name", "category", "base_price"))
    st = sized_broadcast(stores.select("store_id", "region", "city"))
    joined = daily.join(prod, "product_id").join(st, "store_id")
    return (joined.groupBy("product_id", "product_name", "category", "base_price", "region", "city", "sale_date")
            .agg(F.sum("n").alias("transactions"), F.sum("u").alias("units_sold"),
                 to_decimal(F.sum("r"), 18, 2).alias("revenue"),
                 to_decimal(F.sum("p") / F.sum("n"), 10, 2).alias("avg_price")))


def regional_summary(tx: DataFrame, stores: DataFrame) -> DataFrame:
    """Daily totals, order value, reach and temperature per region and city (known stores only)."""
    st = sized_broadcast(stores.select("store_id", "region", "city"))
    return (tx.join(st, "store_id")
            .groupBy("region", "city", _sale_date().alias("sale_date"))
            .agg(F.count("*").alias("total_transactions"), F.sum("units_sold").alias("total_units"),
                 to_decimal(F.sum("revenue"), 18, 2).alias("total_revenue"),
                 to_decimal(F.avg("revenue"), 10, 2).alias("avg_order_value"),
                 F.countDistinct("product_id").alias("unique_products"),
                 F.countDistinct("category").alias("unique_categories"),
                 F.avg("temperature").alias("avg_temperature")))


def performance_metrics(tx: DataFrame) -> DataFrame:
    """Hourly ingest performance: counts and rates, signed lag statistics, revenue, SLA share."""
    lag = F.col("ingest_lag_seconds")
    return (tx.groupBy(_sale_date().alias("metric_date"), F.hour("event_time").alias("metric_hour"))
            .agg(F.count("*").alias("event_count"),
                 to_decimal(F.count("*") / 3600, 10, 2).alias("events_per_second"),
                 F.min(lag).alias("min_latency_sec"), F.max(lag).alias("max_latency_sec"),
                 to_decimal(F.avg(lag), 18, 2).alias("avg_latency_sec"),
                 to_decimal(F.sum("revenue"), 18, 2).alias("hourly_revenue"),
                 F.countDistinct("store_id").alias("active_stores"),
                 F.countDistinct("product_id").alias("active_products"),
                 to_decimal(F.count_if(lag <= 5) * 100 / F.count("*"), 5, 2).alias("sla_pct_under_5sec")))


def daily_throughput(metrics: DataFrame) -> DataFrame:
    """Daily events, average and peak rate, mean hourly latency and worst SLA hour."""
    return (metrics.groupBy("metric_date")
            .agg(F.sum("event_count").alias("total_events"),
                 to_decimal(F.sum("event_count") / 86400, 10, 2).alias("avg_eps"),
                 F.max("events_per_second").alias("peak_eps"),
                 to_decimal(F.avg("avg_latency_sec"), 18, 2).alias("avg_lat"),
                 F.min("sla_pct_under_5sec").alias("min_sla")))


def latency_profile(tx: DataFrame) -> DataFrame:
    """Exact lag extremes, mean and interpolated median and 95th percentile.

    ``percentile`` keeps one counter per distinct lag value (whole seconds),
    merged from partial aggregates, so its state is bounded by the lag range.
    """
    lag = F.col("ingest_lag_seconds")
    return tx.agg(F.count("*").alias("total"), F.min(lag).alias("min_lag"), F.max(lag).alias("max_lag"),
                  F.avg(lag).cast("double").alias("avg_lag"),
                  F.percentile(lag, F.lit(0.5)).alias("p50"), F.percentile(lag, F.lit(0.95)).alias("p95"))


def approx_latency_profile(tx: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """One-pass lag profile: exact count and extremes, approximate p50 / p95 (rank error about 1 / accuracy)."""
    lag = F.col("ingest_lag_seconds")
    q = F.percentile_approx(lag, [0.5, 0.95], accuracy)
    return (tx.agg(F.count("*").alias("total"), F.min(lag).alias("min_lag"), F.max(lag).alias("max_lag"),
                   q.alias("_q"))
              .select("total", "min_lag", "max_lag", F.col("_q")[0].cast("bigint").alias("p50"),
                      F.col("_q")[1].cast("bigint").alias("p95")))


SUMMARY_COLUMNS = (
    "window_start", "window_end", "store_id", "product_id", "category", "units_sold", "revenue",
    "avg_price", "tx_count", "prev_5m_revenue", "revenue_delta_5m", "rolling_15m_units",
    "rolling_15m_revenue",
)


def hourly_summary(tx: DataFrame) -> DataFrame:
    """The window-summary table recomputed at hourly grain; rolling and previous-window fields are 0."""
    start = F.date_trunc("hour", "event_time")
    return (tx.groupBy(start.alias("window_start"), "store_id", "product_id", "category")
            .agg(F.sum("units_sold").alias("units_sold"), F.sum("revenue").alias("revenue"),
                 F.avg("unit_price").alias("avg_price"), F.count("*").alias("tx_count"))
            .withColumn("window_end", F.col("window_start") + F.expr("INTERVAL 1 HOUR"))
            .withColumn("prev_5m_revenue", F.lit(0.0)).withColumn("revenue_delta_5m", F.lit(0.0))
            .withColumn("rolling_15m_units", F.lit(0).cast("bigint"))
            .withColumn("rolling_15m_revenue", F.lit(0.0))
            .select(*SUMMARY_COLUMNS))


def store_hour_breakdown(tx: DataFrame) -> DataFrame:
    """Hourly store totals with the distinct categories sold, sorted and comma-joined."""
    start = F.date_trunc("hour", "event_time")
    return (tx.groupBy(start.alias("window_start"), "store_id")
            .agg(F.count("*").alias("total_events"), to_decimal(F.sum("revenue"), 18, 2).alias("total_revenue"),
                 to_decimal(F.avg("unit_price"), 10, 2).alias("avg_price"),
                 F.sum("units_sold").alias("total_units"),
                 F.array_join(F.array_sort(F.collect_set("category")), ",").alias("category_breakdown"))
            .withColumn("window_end", F.col("window_start") + F.expr("INTERVAL 1 HOUR"))
            .select("window_start", "window_end", "store_id", "total_events", "total_revenue", "avg_price",
                    "total_units", "category_breakdown"))


def realtime_top_groups(tx: DataFrame, as_of: datetime, n: int = 100, window_seconds: int = 300) -> DataFrame:
    """Top ``n`` store × category × product groups by revenue in the last five minutes."""
    g = (since(tx, "event_time", as_of, window_seconds)
         .groupBy("store_id", "category", "product_id")
         .agg(F.count("*").alias("transaction_count"), F.sum("revenue").alias("_rev"),
              F.sum("units_sold").alias("total_units"), F.avg("unit_price").alias("_price"),
              F.avg("temperature").alias("_temp")))
    order = [F.col("_rev").desc(), F.col("store_id"), F.col("category"), F.col("product_id")]
    top = _top(g, order, n)
    return top.select(
        "rank_no", "store_id", "category", "product_id", "transaction_count",
        F.bround("_rev", 2).alias("total_revenue"), "total_units", F.bround("_price", 2).alias("avg_price"),
        F.when(F.col("_temp") != 0, F.bround("_temp", 1)).alias("avg_temperature"))


def kpi_snapshot(tx: DataFrame, as_of: datetime, window_seconds: int = 3600) -> DataFrame:
    """Exactly one row for the last 60 minutes, zeros when nothing sold."""
    return (since(tx, "event_time", as_of, window_seconds)
            .agg(F.count("*").alias("tx_count_60m"),
                 F.coalesce(F.sum("units_sold"), F.lit(0)).cast("bigint").alias("total_units_60m"),
                 F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("total_revenue_60m"),
                 to_decimal(F.coalesce(F.avg("unit_price"), F.lit(0.0)), 18, 4).alias("avg_unit_price_60m"),
                 F.min("event_time").alias("min_event_time"), F.max("event_time").alias("max_event_time"))
            .select(ts_lit(as_of).alias("generated_at_utc"), "*"))


def top_stores(tx: DataFrame, as_of: datetime, n: int = 5) -> DataFrame:
    """Best ``n`` stores by revenue over the last 24 hours."""
    g = (since(tx, "event_time", as_of, 86_400).groupBy("store_id")
         .agg(F.count("*").alias("tx_count_24h"), F.sum("units_sold").alias("total_units_24h"),
              F.sum("revenue").alias("total_revenue_24h"),
              to_decimal(F.avg("unit_price"), 18, 4).alias("avg_unit_price_24h")))
    order = [F.col("total_revenue_24h").desc(), F.col("store_id")]
    return _top(g, order, n).select("rank_no", "store_id", "tx_count_24h", "total_units_24h",
                                    "total_revenue_24h", "avg_unit_price_24h")


def sales_rollup(tx: DataFrame) -> DataFrame:
    """Counts, revenue, units and mean revenue overall, per store and per category.

    One scan aggregates to store × category; each of those small rows is
    tagged with its three level keys and re-aggregated once.
    """
    base = (tx.groupBy("store_id", "category")
              .agg(F.count("*").alias("n"), F.sum("revenue").alias("r"), F.sum("units_sold").alias("u")))
    none = F.lit(None).cast("string")
    levels = F.array(
        F.struct(F.lit("all").alias("level"), none.alias("s"), none.alias("c")),
        F.struct(F.lit("store").alias("level"), F.col("store_id").alias("s"), none.alias("c")),
        F.struct(F.lit("category").alias("level"), none.alias("s"), F.col("category").alias("c")))
    tagged = base.select(F.inline(levels), "n", "r", "u")
    g = tagged.groupBy("level", "s", "c").agg(F.sum("n").alias("tx_count"), F.sum("r").alias("total_revenue"),
                                              F.sum("u").alias("total_units"))
    return g.select("level", F.col("s").alias("store_id"), F.col("c").alias("category"), "tx_count", "total_revenue",
                    "total_units", (F.col("total_revenue") / F.col("tx_count")).alias("avg_revenue"))


def hot_holiday_sales(tx: DataFrame, min_temperature: float = 30.0) -> DataFrame:
    """Revenue per store and category of holiday sales above ``min_temperature``."""
    return (tx.where((F.col("holiday") == 1) & (F.col("temperature") > min_temperature))
              .groupBy("store_id", "category")
              .agg(F.count("*").alias("tx_count"), F.sum("revenue").alias("total_revenue")))


def top_products(tx: DataFrame, products: DataFrame, n: int = 10) -> DataFrame:
    """Best ``n`` products by revenue, with catalogue names (NULL when missing)."""
    g = tx.groupBy("product_id").agg(F.sum("revenue").alias("total_revenue"), F.count("*").alias("tx_count"))
    top = _top(g, [F.col("total_revenue").desc(), F.col("product_id")], n)
    names = sized_broadcast(products.select("product_id", "product_name"))
    return top.join(names, "product_id", "left").select("rank_no", "product_id", "product_name",
                                                         "total_revenue", "tx_count")


def top_transactions(tx: DataFrame, floor: float = 10.0, n: int = 100) -> DataFrame:
    """The ``n`` largest sales with revenue above ``floor``; ties by smaller sequence number."""
    top = _top(tx.where(F.col("revenue") > floor), [F.col("revenue").desc(), F.col("seq_no")], n)
    return top.select("rank_no", "seq_no", "revenue", "store_id", "category")


def daily_profile(tx: DataFrame, low: float = 20.0, high: float = 50.0) -> DataFrame:
    """Per day: count, revenue, first and last hour, mean order and an unrealistic-order flag."""
    g = (tx.groupBy(_sale_date().alias("sale_date"))
         .agg(F.count("*").alias("cnt"), to_decimal(F.sum("revenue"), 18, 0).alias("revenue"),
              F.min(F.hour("event_time")).alias("min_hour"), F.max(F.hour("event_time")).alias("max_hour"),
              to_decimal(F.avg("revenue"), 10, 2).alias("avg_order")))
    return g.withColumn("unrealistic", (F.col("avg_order") > high) | (F.col("avg_order") < low))


def sales_distribution(tx: DataFrame) -> DataFrame:
    """Counts, revenue, mean and spread of price by category, by hour of day and by weather.

    Each row is tagged with its three (dimension, value) pairs and aggregated
    in a single pass.
    """
    pairs = F.array(
        F.struct(F.lit("category").alias("dimension"), F.col("category").alias("value")),
        F.struct(F.lit("hour").alias("dimension"), F.hour("event_time").cast("string").alias("value")),
        F.struct(F.lit("weather").alias("dimension"), F.col("weather").alias("value")),
    )
    exploded = tx.select(F.inline(pairs), "revenue", "unit_price")
    return (exploded.groupBy("dimension", "value")
            .agg(F.count("*").alias("cnt"), F.sum("revenue").alias("total_revenue"),
                 to_decimal(F.avg("unit_price"), 10, 2).alias("avg_price"),
                 to_decimal(F.stddev_samp("unit_price"), 10, 2).alias("std_price"),
                 to_decimal(F.avg("revenue"), 10, 2).alias("avg_revenue")))


def derive_products(tx: DataFrame) -> DataFrame:
    """A product dimension rebuilt from sales: mean selling price as base price, a default name."""
    return (tx.groupBy("product_id", "category")
            .agg(to_decimal(F.avg("unit_price"), 10, 2).alias("base_price"))
            .select("product_id", F.concat(F.lit("Product "), "product_id").alias("product_name"),
                    "category", "base_price"))


def region_store_totals(tx: DataFrame, stores: DataFrame) -> DataFrame:
    """Transactions, revenue and product reach per region and store (known stores only)."""
    per_store = (tx.groupBy("store_id")
                   .agg(F.count("*").alias("tx_count"), F.sum("revenue").alias("total_revenue"),
                        F.countDistinct("product_id").alias("distinct_products")))
    st = sized_broadcast(stores.select("store_id", "region"))
    return per_store.join(st, "store_id").select("region", "store_id", "tx_count", "total_revenue",
                                                 "distinct_products")


def daily_revenue_trend(tx: DataFrame) -> DataFrame:
    """Daily revenue per store and category with the previous trading day's revenue and growth."""
    g = (tx.groupBy(_sale_date().alias("sale_date"), "store_id", "category")
         .agg(F.sum("revenue").alias("total_revenue"), F.count("*").alias("total_orders"),
              F.avg("revenue").alias("avg_order_value")))
    prev = F.lag("total_revenue").over(Window.partitionBy("store_id", "category").orderBy("sale_date"))
    return (g.withColumn("prev_day_revenue", prev)
             .withColumn("dod_growth_pct",
                         F.when(F.col("prev_day_revenue") > 0,
                                (F.col("total_revenue") - F.col("prev_day_revenue")) / F.col("prev_day_revenue") * 100)))


def day_over_day_growth(tx: DataFrame, stores: DataFrame, floor: float = 100.0) -> DataFrame:
    """Daily revenue growth per region and overall (``ALL``) over days above ``floor``, newest first."""
    per_store = (tx.groupBy("store_id", _sale_date().alias("sale_date"))
                   .agg(F.sum("revenue").alias("r"), F.sum("units_sold").alias("u")))
    st = sized_broadcast(stores.select("store_id", "region"))
    regional = per_store.join(st, "store_id").groupBy("region", "sale_date").agg(
        F.sum("r").alias("daily_revenue"), F.sum("u").alias("daily_quantity"))
    overall = per_store.groupBy("sale_date").agg(
        F.sum("r").alias("daily_revenue"), F.sum("u").alias("daily_quantity")).withColumn("region", F.lit("ALL"))
    days = regional.unionByName(overall).where(F.col("daily_revenue") > floor)
    w = Window.partitionBy("region").orderBy(F.col("sale_date").desc())
    ranked = (days.withColumn("date_rank", F.row_number().over(w))
                  .withColumn("prev_revenue", F.lead("daily_revenue").over(w))
                  .withColumn("prev_date", F.lead("sale_date").over(w)))
    growth = F.when(F.col("prev_revenue") > 0,
                    F.round((F.col("daily_revenue") - F.col("prev_revenue")) * 100 / F.col("prev_revenue"), 2))
    return ranked.select("region", "sale_date", "daily_revenue", "daily_quantity", "prev_revenue", "prev_date",
                         growth.alias("dod_growth_pct"), "date_rank")


def hourly_surge(tx: DataFrame, sigmas: float = 2.0) -> DataFrame:
    """Hours whose revenue exceeds the day's hourly mean by more than ``sigmas`` sample deviations."""
    g = (tx.groupBy(_sale_date().alias("sale_date"), F.hour("event_time").alias("hr"))
         .agg(F.sum("revenue").alias("rev"), F.count("*").alias("cnt")))
    day = Window.partitionBy("sale_date")
    g = g.withColumn("_avg", F.avg("rev").over(day)).withColumn("_std", F.stddev_samp("rev").over(day))
    status = F.when(F.col("rev") > F.col("_avg") + sigmas * F.col("_std"), "SURGE DETECTED").otherwise("Normal")
    z = F.when(F.col("_std") != 0, ((F.col("rev") - F.col("_avg")) / F.col("_std")).try_cast("decimal(5,2)"))
    return g.select("sale_date", "hr", "rev", "cnt", status.alias("status"), z.alias("z_score"))


def price_drift(tx: DataFrame, baseline_end: date, recent_start: datetime, z_limit: float = 2.0) -> DataFrame:
    """Per category, recent mean unit price against a baseline period as z-score and % change."""
    in_base = _sale_date() <= F.lit(baseline_end)
    in_recent = F.col("event_time") >= ts_lit(recent_start)
    price = F.col("unit_price")
    g = (tx.where(in_base | in_recent).groupBy("category")
         .agg(F.avg(F.when(in_base, price)).alias("base_avg"),
              F.stddev_samp(F.when(in_base, price)).alias("base_std"),
              F.count_if(in_base).alias("base_n"),
              F.avg(F.when(in_recent, price)).alias("recent_avg"),
              F.count_if(in_recent).alias("cnt"))
         .where((F.col("base_n") > 0) & (F.col("cnt") > 0)))
    z = F.when(F.col("base_std") != 0, (F.col("recent_avg") - F.col("base_avg")) / F.col("base_std"))
    pct = F.when(F.col("base_avg") != 0, (F.col("recent_avg") - F.col("base_avg")) * 100 / F.col("base_avg"))
    return g.select(
        "category", to_decimal(F.col("base_avg"), 10, 2).alias("baseline_price"),
        to_decimal(F.col("recent_avg"), 10, 2).alias("recent_price"),
        z.try_cast("decimal(8,2)").alias("z_score"), pct.try_cast("decimal(8,1)").alias("pct_change"),
        F.when(F.abs(z) > z_limit, "DRIFT").otherwise("OK").alias("status"), "cnt")


def latest_day_growth(tx: DataFrame) -> DataFrame:
    """Per store: revenue on the latest date of all data and on the calendar day before, and growth."""
    latest = tx.agg(F.to_date(F.max("event_time")).alias("latest_date"))
    per_day = tx.groupBy("store_id", _sale_date().alias("d")).agg(F.sum("revenue").alias("r"))
    j = per_day.crossJoin(F.broadcast(latest))
    g = j.groupBy("store_id", "latest_date").agg(
        F.coalesce(F.sum(F.when(F.col("d") == F.col("latest_date"), F.col("r"))), F.lit(0.0)).alias("revenue_latest_day"),
        F.coalesce(F.sum(F.when(F.col("d") == F.date_sub("latest_date", 1), F.col("r"))), F.lit(0.0)).alias("revenue_previous_day"))
    growth = F.when((F.col("revenue_latest_day") != 0) & (F.col("revenue_previous_day") != 0),
                    (F.col("revenue_latest_day") - F.col("revenue_previous_day")) / F.col("revenue_previous_day"))
    return g.withColumn("growth", growth)


def holiday_flag(tx: DataFrame, holidays: Sequence[date]) -> DataFrame:
    """Mark each sale whose UTC date is in ``holidays`` and compare with the reported flag."""
    d = _sale_date()
    flag = F.when(d.isin(*[F.lit(h) for h in holidays]), 1).otherwise(0)
    return tx.select("seq_no", d.alias("sale_date"), flag.alias("holiday_flag"),
                     F.col("holiday").alias("reported_holiday"),
                     (flag != F.col("holiday")).alias("mismatch"))


def sales_by_region(tx: DataFrame, stores: DataFrame) -> DataFrame:
    """Sales of known stores with store attributes, sale date and hour."""
    st = sized_broadcast(stores.select("store_id", "store_name", "region", "city", "province"))
    return tx.join(st, "store_id").select(
        "seq_no", "store_id", "product_id", "category", "units_sold", "revenue", "store_name", "region",
        "city", "province", _sale_date().alias("sale_date"), F.hour("event_time").alias("sale_hour"))


def orphan_facts(tx: DataFrame, stores: DataFrame, products: DataFrame) -> DataFrame:
    """Sales whose store or product has no dimension row (exact match)."""
    st = sized_broadcast(stores.select("store_id").distinct().withColumn("_s", F.lit(True)))
    pr = sized_broadcast(products.select("product_id").distinct().withColumn("_p", F.lit(True)))
    j = tx.select("seq_no", "store_id", "product_id").join(st, "store_id", "left").join(pr, "product_id", "left")
    return (j.select("seq_no", "store_id", "product_id", F.col("_s").isNull().alias("missing_store"),
                     F.col("_p").isNull().alias("missing_product"))
             .where(F.col("missing_store") | F.col("missing_product")))


def sliding_average_alerts(tx: DataFrame, span_seconds: int = 900, threshold: float = 500.0) -> DataFrame:
    """Sales whose store's trailing mean revenue over ``(t - span, t]`` exceeds ``threshold``."""
    w = trailing_time_window(tx.select("seq_no", "store_id", "event_time", "revenue"), ["store_id"],
                             "event_time", span_seconds,
                             {"avg_revenue_15m": F.avg("revenue"), "rows_15m": F.count("*")})
    return w.where(F.col("avg_revenue_15m") > threshold).select("seq_no", "store_id", "event_time",
                                                                 "avg_revenue_15m", "rows_15m")


def training_aggregate(tx: DataFrame, as_of: datetime, days: int = 90,
                       rain_labels: Sequence[str] = ("rainy", "stormy")) -> DataFrame:
    """Hourly training rows of the last ``days`` days per store and product with summed targets."""
    d = _sale_date()
    return (since(tx, "event_time", as_of, days * 86_400)
            .groupBy(d.alias("date"), F.hour("event_time").alias("hour"), "store_id", "product_id", "category")
            .agg(F.avg("temperature").alias("temperature"),
                 F.max(F.col("weather").isin(*rain_labels).cast("int")).alias("is_rainy"),
                 F.max("holiday").alias("holiday"), F.sum("units_sold").alias("quantity"),
                 F.sum("revenue").alias("revenue"))
            .select("date", "hour", F.dayofmonth("date").alias("day_of_month"), F.month("date").alias("month"),
                    F.when(F.dayofweek("date").isin(1, 7), 1).otherwise(0).alias("is_weekend"),
                    "store_id", "product_id", "category", "temperature", "is_rainy", "holiday", "quantity",
                    "revenue"))


def data_audit(tx: DataFrame, orphans: DataFrame, growth: DataFrame, as_of: datetime,
               period_start: date, period_end: date, expected_days: int = 28) -> DataFrame:
    """Pass / fail table of the final data checks."""
    d = _sale_date()
    stats = tx.agg(
        F.count("*").cast("double").alias("row_count"),
        F.countDistinct(F.when((d >= F.lit(period_start)) & (d < F.lit(period_end)), d)).cast("double").alias("days_covered"),
        F.round(F.avg("revenue"), 2).alias("avg_order"),
        F.max("event_time").alias("_max_time"))
    orph = orphans.agg(F.count_if("missing_store").cast("double").alias("orphan_stores"),
                       F.count_if("missing_product").cast("double").alias("orphan_products"))
    dod = growth.where((F.col("region") == "ALL") & (F.col("date_rank") == 1)).agg(
        F.max("dod_growth_pct").alias("dod_growth"))
    elapsed_us = F.unix_micros(ts_lit(as_of)) - F.unix_micros(F.col("_max_time"))
    one = stats.crossJoin(orph).crossJoin(dod).withColumn(
        "freshness_minutes", (F.when(elapsed_us >= 0, F.floor(elapsed_us / 60e6))
                              .otherwise(-F.floor(-elapsed_us / 60e6))).cast("double"))
    checks = {
        "row_count": F.col("row_count") >= 1,
        "days_covered": F.col("days_covered") == expected_days,
        "avg_order": F.col("avg_order").between(10, 60),
        "dod_growth": F.coalesce(F.col("dod_growth").between(-30, 30), F.lit(False)),
        "orphan_stores": F.col("orphan_stores") == 0,
        "orphan_products": F.col("orphan_products") == 0,
        "freshness_minutes": F.coalesce(F.col("freshness_minutes") <= 60, F.lit(False)),
    }
    rows = F.array(*[F.struct(F.lit(k).alias("check_name"), F.col(k).cast("double").alias("value"),
                              F.coalesce(v, F.lit(False)).alias("passed")) for k, v in checks.items()])
    return one.select(F.inline(rows))
