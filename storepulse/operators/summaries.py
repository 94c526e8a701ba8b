"""Windowed sales summaries, live tiles and anomaly detection.

The five-minute summary is keyed by store × product × category, so windows
over it (previous window, trailing 15 minutes) are small per key. Detection
over raw sales runs per store inside time buckets with context rows copied
from the previous bucket, so a busy store is spread over many tasks.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from storepulse.operators.reports import SUMMARY_COLUMNS, since

SUMMARY_KEYS = ("store_id", "product_id", "category")


def window_time(tx: DataFrame, max_lateness_seconds: int = 60) -> DataFrame:
    """Add ``w``: the later of event time and arrival minus ``max_lateness_seconds`` (late events are clamped)."""
    return tx.withColumn("w", F.greatest(F.col("event_time"),
                                         F.col("enqueued_time") - F.make_dt_interval(secs=F.lit(max_lateness_seconds))))


def five_minute_windows(tx: DataFrame) -> DataFrame:
    """Tumbling five-minute totals per store, product and category on the adjusted window time."""
    return (window_time(tx).groupBy(F.window("w", "5 minutes").alias("win"), *SUMMARY_KEYS)
            .agg(F.sum("units_sold").alias("units_sold"), F.sum("revenue").alias("revenue"),
                 F.avg("unit_price").alias("avg_price"), F.count("*").alias("tx_count"))
            .select(F.col("win.start").alias("window_start"), F.col("win.end").alias("window_end"), *SUMMARY_KEYS,
                    "units_sold", "revenue", "avg_price", "tx_count"))


def window_parts(tx: DataFrame) -> DataFrame:
    """Sums of five-minute windows over some of the sales, which :func:`merge_parts` can add up."""
    return (window_time(tx).groupBy(F.window("w", "5 minutes").alias("win"), *SUMMARY_KEYS)
            .agg(F.sum("units_sold").alias("units_sold"), F.sum("revenue").alias("revenue"),
                 F.sum("unit_price").alias("prices"), F.count("unit_price").alias("priced"), F.count("*").alias("tx_count"))
            .select(F.col("win.start").alias("window_start"), F.col("win.end").alias("window_end"), *SUMMARY_KEYS,
                    "units_sold", "revenue", "prices", "priced", "tx_count"))


def merge_parts(parts: DataFrame) -> DataFrame:
    """The windows of :func:`five_minute_windows` from the parts of all sales."""
    return (parts.groupBy("window_start", "window_end", *SUMMARY_KEYS)
            .agg(F.sum("units_sold").alias("units_sold"), F.sum("revenue").alias("revenue"),
                 (F.sum("prices") / F.sum("priced")).alias("avg_price"), F.sum("tx_count").alias("tx_count")))


def with_previous_and_rolling(windows: DataFrame, max_gap_seconds: int = 3600) -> DataFrame:
    """Add the previous non-empty window's revenue (0 beyond ``max_gap_seconds``), the delta, and
    trailing 15-minute units and revenue (this window and the two before it)."""
    end_s = F.unix_seconds("window_end")
    by_key = Window.partitionBy(*SUMMARY_KEYS).orderBy(end_s)
    rolling = by_key.rangeBetween(-600, 0)
    prev_rev = F.lag("revenue").over(by_key)
    prev_end = F.lag(end_s).over(by_key)
    prev = F.when(prev_end.isNotNull() & (end_s - prev_end <= max_gap_seconds), prev_rev).otherwise(0.0)
    out = (windows.withColumn("prev_5m_revenue", prev)
                  .withColumn("revenue_delta_5m", F.col("revenue") - F.col("prev_5m_revenue"))
                  .withColumn("rolling_15m_units", F.sum("units_sold").over(rolling).cast("bigint"))
                  .withColumn("rolling_15m_revenue", F.sum("revenue").over(rolling)))
    return out.select(*SUMMARY_COLUMNS)


def sales_window_summary(tx: DataFrame) -> DataFrame:
    """The five-minute summary table with previous-window and trailing 15-minute columns."""
    return with_previous_and_rolling(five_minute_windows(tx))


def realtime_tiles(summary: DataFrame) -> DataFrame:
    """One-minute store × category tiles re-aggregated from the summary (tile time = window end)."""
    tile = F.window(F.col("window_end") - F.expr("INTERVAL 1 MICROSECOND"), "1 minute")
    g = (summary.groupBy(tile.alias("t"), "store_id", "category")
         .agg(F.sum("tx_count").alias("transaction_count"), F.sum("units_sold").alias("total_quantity"),
              F.sum("revenue").alias("total_revenue"), F.avg("avg_price").alias("avg_unit_price")))
    aov = F.when(F.col("transaction_count") != 0, F.col("total_revenue") / F.col("transaction_count")).otherwise(0.0)
    return g.select(F.col("t.end").alias("tile_time"), "store_id", "category", "transaction_count",
                    F.col("total_quantity").cast("bigint").alias("total_quantity"), "total_revenue",
                    aov.alias("avg_order_value"), "avg_unit_price")


def tile_messages(tiles: DataFrame) -> DataFrame:
    """Each tile as a JSON message keyed by store, for the BI push feed."""
    return tiles.select(F.col("store_id").alias("message_key"), F.to_json(F.struct(*tiles.columns)).alias("payload"))


def hourly_trend(summary: DataFrame, as_of: datetime, days: int = 3) -> DataFrame:
    """The last ``days`` of summaries rolled up from product to category per store."""
    return (since(summary, "window_start", as_of, days * 86_400)
            .groupBy("window_start", "window_end", "store_id", "category")
            .agg(F.sum("units_sold").alias("total_units"), F.sum("revenue").alias("total_revenue"),
                 F.sum("tx_count").alias("total_transactions"), F.avg("avg_price").alias("avg_price"),
                 F.countDistinct("product_id").alias("unique_products")))


def zscore_alerts(summary: DataFrame, as_of: datetime, lookback_hours: int = 24, history: int = 12,
                  threshold: float = 2.5) -> DataFrame:
    """Store revenue windows whose |z| against up to ``history`` preceding windows reaches ``threshold``."""
    per_store = (since(summary, "window_end", as_of, lookback_hours * 3600)
                 .groupBy("store_id", "window_end").agg(F.sum("revenue").alias("total_revenue")))
    w = Window.partitionBy("store_id").orderBy("window_end").rowsBetween(-history, -1)
    s = (per_store.withColumn("rolling_mean", F.avg("total_revenue").over(w))
                  .withColumn("rolling_std", F.stddev_samp("total_revenue").over(w))
                  .where(F.col("rolling_std").isNotNull()))
    z = F.when(F.col("rolling_std") == 0, 0.0).otherwise(
        F.abs(F.col("total_revenue") - F.col("rolling_mean")) / F.col("rolling_std"))
    s = s.withColumn("z", z).where(F.col("z") >= threshold)
    return s.select(F.col("window_end").alias("alert_time"), "store_id",
                    F.when(F.col("total_revenue") > F.col("rolling_mean"), "spike").otherwise("dip").alias("type"),
                    F.col("z").alias("value"))


def new_alerts(alerts: DataFrame, existing: DataFrame) -> DataFrame:
    """Alerts whose (time, store, type) is not already stored."""
    known = existing.select(F.col("alert_time"), "store_id", "type").distinct()
    return alerts.join(known, ["alert_time", "store_id", "type"], "left_anti")


def spike_and_dip(tx: DataFrame, confidence: float = 95.0, history: int = 120, span_seconds: int = 1800,
                  min_history: int = 5, bucket_seconds: int = 86_400) -> DataFrame:
    """Per store, flag sales whose integer-truncated revenue is anomalous against recent history.

    History is up to ``history`` earlier sales of the store within
    ``span_seconds``; a sale is flagged when its two-sided z-score exceeds the
    normal quantile of ``confidence`` and at least ``min_history`` earlier
    sales exist. Buckets of ``bucket_seconds`` with context rows keep a busy
    store spread over tasks and the result exact. A sale's history is the difference
    of two running totals, so its cost doesn't depend on ``history``.
    """
    from statistics import NormalDist

    zcrit = NormalDist().inv_cdf(0.5 + confidence / 200.0)
    span_us, bucket_us = span_seconds * 1_000_000, bucket_seconds * 1_000_000
    base = (tx.select("seq_no", "store_id", "event_time", F.col("revenue").cast("bigint").alias("v"))
              .withColumn("_us", F.unix_micros("event_time"))
              .withColumn("_b", F.floor(F.col("_us") / bucket_us)))
    ctx = (base.where(F.col("_us") >= (F.col("_b") + 1) * bucket_us - span_us)
               .withColumn("_b", F.col("_b") + 1).withColumn("_ctx", F.lit(True)))
    both = base.withColumn("_ctx", F.lit(False)).unionByName(ctx)
    exact = F.col("v").cast("decimal(19,0)")

    def totals(window: WindowSpec) -> Column:
        """Number, sum and sum of squares; whole numbers, so that differences of running totals are exact."""
        return F.struct(F.count("v").over(window).alias("n"), F.coalesce(F.try_sum(exact).over(window), F.lit(0)).alias("sum"),
                        F.coalesce(F.try_sum(exact * exact).over(window), F.lit(0)).alias("squares"))

    store = Window.partitionBy("store_id", "_b")
    in_order = store.orderBy("_us", "seq_no")
    s = both.withColumn("_all", totals(in_order.rowsBetween(Window.unboundedPreceding, -1)))
    s = s.withColumn("_over", F.lag("_all", history).over(in_order))
    s = s.withColumn("_old", totals(store.orderBy("_us").rangeBetween(Window.unboundedPreceding, -span_us - 1)))
    s = s.where(~F.col("_ctx")).withColumn("_gone", F.greatest("_over", "_old"))  # the one with more sales
    n, total, squares = (F.col(f"_all.{x}") - F.col(f"_gone.{x}") for x in ("n", "sum", "squares"))
    s = s.select("*", n.alias("_n"), total.alias("_sum"), squares.alias("_squares")).where(F.col("_n") >= min_history)
    spread = F.try_subtract(F.try_multiply(F.col("_n").cast("decimal(10,0)"), "_squares"), F.try_multiply("_sum", "_sum"))
    sd = F.sqrt(spread.cast("double") / (F.col("_n") * (F.col("_n") - 1)))
    score = F.when(spread > 0, F.abs(F.col("v") - F.col("_sum").cast("double") / F.col("_n")) / sd)
    s = s.withColumn("score", score).where(F.col("score") > zcrit)
    return s.select(F.col("event_time").alias("alert_time"), "store_id", F.lit("spike_or_dip").alias("type"),
                    F.col("v").cast("double").alias("value"), "score", "seq_no")


def hopping_summary(tx: DataFrame, size: str = "15 minutes", slide: str = "5 minutes") -> DataFrame:
    """Rolling units and revenue per store and product in windows of ``size`` sliding by ``slide``."""
    return (window_time(tx).groupBy(F.window("w", size, slide).alias("win"), "store_id", "product_id")
            .agg(F.sum("units_sold").alias("units_sold"), F.sum("revenue").alias("revenue"),
                 F.count("*").alias("tx_count"))
            .select(F.col("win.start").alias("window_start"), F.col("win.end").alias("window_end"), "store_id",
                    "product_id", "units_sold", "revenue", "tx_count"))
