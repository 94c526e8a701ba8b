"""Reports over the alert, monitoring and access-audit logs."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storepulse.functions.numeric import to_decimal
from storepulse.functions.times import text_utc
from storepulse.sources.tables import sized_broadcast


def severity(value: Column, high: float, medium: float) -> Column:
    """'high' above ``high``, 'medium' above ``medium``, else 'low' (NULL value is 'low')."""
    return F.when(value > high, "high").when(value > medium, "medium").otherwise("low")


def _since(df: DataFrame, col: str, as_of: datetime, seconds: int) -> DataFrame:
    return df.where(F.col(col) >= F.lit(as_of).cast("timestamp") - F.make_dt_interval(secs=F.lit(seconds)))


def alert_kpi(alerts: DataFrame, as_of: datetime) -> DataFrame:
    """Per alert type over the last 24 hours: count, mean value, first and last time."""
    return (_since(alerts, "alert_time", as_of, 86_400).groupBy(F.col("type").alias("alert_type"))
            .agg(F.count("*").alias("alert_count"),
                 to_decimal(F.coalesce(F.avg("value"), F.lit(0.0)), 18, 4).alias("avg_alert_value"),
                 F.min("alert_time").alias("first_alert_time"), F.max("alert_time").alias("last_alert_time")))


def alert_measures(alerts: DataFrame) -> DataFrame:
    """Per store: count, mean value, high-value count and the count on the latest alert date."""
    latest = alerts.agg(F.to_date(F.max("alert_time")).alias("_latest"))
    return (alerts.crossJoin(F.broadcast(latest)).groupBy("store_id")
            .agg(F.count("*").alias("alert_count"), F.avg("value").alias("avg_value"),
                 F.count_if(F.col("value") > 1000).alias("high_value_count"),
                 F.count_if(F.to_date("alert_time") == F.col("_latest")).alias("latest_day_count")))


def with_severity(alerts: DataFrame, high: float = 1000.0, medium: float = 100.0) -> DataFrame:
    """Every alert with its severity and a 0 / 1 high-value flag."""
    return alerts.select("alert_id", "alert_time", "store_id", "type", "value",
                         severity(F.col("value"), high, medium).alias("severity"),
                         F.when(F.col("value") > high, 1).otherwise(0).alias("is_high_value"))


def alert_summary(alerts: DataFrame, high: float = 50.0, medium: float = 20.0) -> DataFrame:
    """Alert counts and values by date, hour, store, type and severity band."""
    return (alerts.groupBy(F.to_date("alert_time").alias("alert_date"), F.hour("alert_time").alias("alert_hour"),
                           "store_id", F.col("type").alias("alert_type"),
                           severity(F.col("value"), high, medium).alias("severity"))
            .agg(F.count("*").alias("alert_count"), F.avg("value").alias("avg_alert_value"),
                 F.max("value").alias("max_alert_value")))


def alert_value_bands(alerts: DataFrame) -> DataFrame:
    """Cumulative counts above 1000, 500 and 100, total, and truncated max and mean."""
    v = F.col("value")
    return alerts.agg(F.count_if(v > 1000).alias("high_1000"), F.count_if(v > 500).alias("high_500"),
                      F.count_if(v > 100).alias("high_100"), F.count("*").alias("total"),
                      F.max(v).cast("int").alias("max_val"), F.avg(v).cast("int").alias("avg_val"))


def alerts_by_region(alerts: DataFrame, stores: DataFrame, high: float = 1000.0, medium: float = 100.0) -> DataFrame:
    """Daily alert statistics per store, region, type and severity with a high-value count."""
    st = sized_broadcast(stores.select("store_id", "region", "city"))
    return (alerts.join(st, "store_id")
            .groupBy(F.to_date("alert_time").alias("alert_date"), "store_id", "region", "city",
                     F.col("type").alias("alert_type"), severity(F.col("value"), high, medium).alias("severity"))
            .agg(F.count("*").alias("alert_count"), F.avg("value").alias("avg_value"), F.max("value").alias("max_value"),
                 F.count_if(F.col("value") > high).alias("high_value_count")))


def localize_times(alerts: DataFrame, audit: DataFrame, offset_hours: int = 7) -> DataFrame:
    """Alert and audit times as UTC text and as business-time text (UTC+7)."""
    rows = (alerts.select(F.lit("alert").alias("source"), F.col("alert_id").alias("id"), F.col("alert_time").alias("t"))
            .unionByName(audit.select(F.lit("audit").alias("source"), F.col("audit_id").alias("id"),
                                      F.col("access_time").alias("t"))))
    local = F.col("t") + F.make_dt_interval(hours=F.lit(offset_hours))
    return rows.select("source", "id", text_utc(F.col("t")).alias("utc_text"), text_utc(local).alias("local_text"))


def latest_ops_events(monitor: DataFrame, audit: DataFrame, n_monitor: int = 50, n_audit: int = 20) -> DataFrame:
    """Newest monitoring events and audit rows for the web pages."""
    def top(df, kind, id_col, time_col, label, n):
        order = [F.col(time_col).desc(), F.col(id_col).desc()]
        t = df.orderBy(*order).limit(n)
        return t.select(F.lit(kind).alias("kind"), F.row_number().over(Window.orderBy(*order)).alias("rank_no"),
                        F.col(id_col).alias("id"), F.col(time_col).alias("event_time"), F.col(label).alias("label"))
    return top(monitor, "monitoring", "log_id", "event_time", "event_type", n_monitor).unionByName(
        top(audit, "audit", "audit_id", "access_time", "action", n_audit))


def denied_access(audit: DataFrame) -> DataFrame:
    """Denials and the last attempt per user."""
    return (audit.where(F.col("result") == "DENIED").groupBy("user_email")
            .agg(F.count("*").alias("denied_count"), F.max("access_time").alias("last_attempt")))


def monitoring_summary(monitor: DataFrame, as_of: datetime) -> DataFrame:
    """Per event type over the last 7 days: events, mean and worst MAE, last event, retrains."""
    return (_since(monitor, "event_time", as_of, 7 * 86_400).groupBy("event_type")
            .agg(F.count("*").alias("event_count"), F.avg("mae_value").alias("avg_mae"),
                 F.max("mae_value").alias("max_mae"), F.max("event_time").alias("last_event_time"),
                 F.count_if(F.col("retrain_triggered")).alias("total_retrains")))
