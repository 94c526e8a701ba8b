"""Explicit schemas of the retail tables and a reader that never infers.

Each table is one Parquet dataset named after the table inside a folder.
Reading with a declared schema keeps types stable across files and lets the
scan prune to the columns a report needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from storepulse.session import use_utc

SCHEMAS: dict[str, str] = {
    "sale_events": "seq_no bigint, partition_id int, enqueued_time timestamp, body string",
    "weather_events": (
        "reading_id bigint, event_ts string, store_id string, temperature double, weather string, "
        "humidity_pct double, wind_kmh double, precip_mm double, enqueued_time timestamp"
    ),
    "stock_ticks": (
        "tick_id bigint, event_ts string, symbol string, price double, volume bigint, sector string, "
        "enqueued_time timestamp"
    ),
    "stores": (
        "store_id string, store_name string, region string, city string, province string, "
        "latitude double, longitude double, store_type string, open_date date, assortment string, "
        "competition_distance double, competition_open_month int, competition_open_year int, "
        "promo2 int, promo2_since_week int, promo2_since_year int, promo_interval string"
    ),
    "products": "product_id string, product_name string, category string, base_price decimal(10,2)",
    "promotion_rules": (
        "rule_id bigint, rule_name string, weekdays array<bigint>, hour_from int, hour_to int, day_from int, "
        "categories array<string>, weather string, store_id string, holiday int, discount double, qty_boost double"
    ),
    "pos_orders": (
        "line_id bigint, order_id bigint, order_time timestamp, customer_id string, "
        "customer_segment string, store_id string, product_id string, quantity int, "
        "unit_price double, discount double, payment_method string, viral_prob double, "
        "similarity double"
    ),
    "forecasts": (
        "forecast_id bigint, forecast_date date, forecast_hour int, store_id string, "
        "product_id string, category string, predicted_quantity int, "
        "predicted_revenue decimal(15,2), confidence_lower decimal(15,2), "
        "confidence_upper decimal(15,2), model_version string, created_at timestamp"
    ),
    "alert_log": "alert_id bigint, alert_time timestamp, store_id string, type string, value double",
    "model_requests": (
        "request_id bigint, received_at timestamp, body string, model_version string, "
        "status_code int, duration_ms bigint, pred_revenue double, pred_quantity int, "
        "shadow_version string, shadow_revenue double, shadow_quantity int"
    ),
    "monitor_log": (
        "log_id bigint, event_time timestamp, event_type string, mae_value double, "
        "threshold double, model_version string, retrain_triggered boolean, details string"
    ),
    "access_grants": (
        "access_id string, user_email string, display_name string, role string, "
        "department string, resource_type string, resource_name string, status string, "
        "region string, allowed_store_ids string, granted_date date, last_access_date date"
    ),
    "access_log": (
        "audit_id bigint, access_time timestamp, user_email string, action string, "
        "table_name string, row_count int, ip_address string, user_agent string, result string"
    ),
}


def schema_of(name: str) -> StructType:
    """The declared Spark schema of a table."""
    return StructType.fromDDL(SCHEMAS[name])


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str, limit: int | None = None) -> DataFrame:
    """Scan one table with its declared schema; ``limit`` previews the first rows."""
    use_utc(spark)
    df = spark.read.schema(schema_of(name)).parquet(table_path(base_dir, name))
    return df.limit(limit) if limit is not None else df


def sized_broadcast(df: DataFrame, max_rows: int = 2_000_000) -> DataFrame:
    """Mark a dimension for broadcast only when its row count is within ``max_rows``.

    Above the bound the frame is returned unchanged and Spark plans a
    shuffle join instead, so a dimension that grows never floods executors.
    """
    if df.isStreaming:
        return df
    n = df.count()
    return F.broadcast(df) if n <= max_rows else df
