"""From raw sales messages to the transactions table (``tx``).

A message is identified by its broker sequence number; redelivered copies
share it and count once. Fields are read by JSON kind: ids as written,
quantity as a whole number (JSON integer, number truncated toward zero, or
integer text), price and temperature as a number or numeric text. Messages
without a parseable time, store, product, quantity or price are dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storepulse.functions import jsonfields as J
from storepulse.functions.times import parse_instant, whole_seconds
from storepulse.sources.tables import sized_broadcast

SALE_FIELDS = ("timestamp", "store_id", "product_id", "quantity", "price", "temperature", "weather", "holiday")

TX_COLUMNS = (
    "seq_no", "event_time", "store_id", "product_id", "units_sold", "unit_price", "revenue",
    "temperature", "weather", "holiday", "category", "enqueued_time", "ingest_lag_seconds",
)


def _raw(name: str) -> Column:
    return F.col(f"_j_{name}")


def _kind(name: str) -> Column:
    return F.col(f"_jk_{name}")


def parse_sales(events: DataFrame) -> DataFrame:
    """Typed fields of every message, before any row is dropped.

    Adds ``is_object``, ``event_time``, ``store_id``, ``product_id``,
    ``units_sold``, ``unit_price``, ``temperature``, ``weather`` (raw text)
    and ``holiday`` (whole number or NULL) next to the input columns.
    """
    df = J.with_fields(events, "body", SALE_FIELDS)
    return df.select(
        *events.columns,
        F.col("_j_obj").alias("is_object"),
        parse_instant(J.string_of(_raw("timestamp"), _kind("timestamp"))).alias("event_time"),
        J.text_of(_raw("store_id"), _kind("store_id"), J.number_as_written(F.col("body"), "store_id")).alias("store_id"),
        J.text_of(_raw("product_id"), _kind("product_id"), J.number_as_written(F.col("body"), "product_id")).alias("product_id"),
        J.whole_number_of(_raw("quantity"), _kind("quantity")).alias("units_sold"),
        J.real_number_of(_raw("price"), _kind("price")).alias("unit_price"),
        J.real_number_of(_raw("temperature"), _kind("temperature")).alias("temperature"),
        J.text_of(_raw("weather"), _kind("weather")).alias("weather_text"),
        J.whole_number_of(_raw("holiday"), _kind("holiday")).alias("holiday_value"),
    )


def label_categories(df: DataFrame, products: DataFrame, default: str = "Other") -> DataFrame:
    """Add ``category`` from the catalogue by exact product id; unknown or NULL gives ``default``."""
    cats = sized_broadcast(products.select("product_id", F.col("category").alias("_category")))
    return (df.join(cats, on="product_id", how="left")
              .withColumn("category", F.coalesce(F.col("_category"), F.lit(default)))
              .drop("_category"))


KEEP_COLUMNS = ("event_time", "store_id", "product_id", "units_sold", "unit_price")


def keep_condition(columns=KEEP_COLUMNS) -> Column:
    """A message is kept when it is a JSON object and all ``columns`` parsed."""
    cond = F.col("is_object")
    for c in columns:
        cond = cond & F.col(c).isNotNull()
    return cond


def transaction_columns(parsed: DataFrame) -> DataFrame:
    """Transaction columns of parsed messages (before categories), plus the ``_keep`` flag."""
    return parsed.select(
        "seq_no", "event_time", "store_id", "product_id", "units_sold", "unit_price",
        (F.col("units_sold") * F.col("unit_price")).alias("revenue"),
        "temperature",
        F.when(F.col("weather_text").isNull() | (F.trim(F.col("weather_text")) == ""), F.lit("unknown"))
         .otherwise(F.lower(F.col("weather_text"))).alias("weather"),
        F.coalesce(F.col("holiday_value"), F.lit(0)).cast("bigint").alias("holiday"),
        "enqueued_time",
        (whole_seconds(F.col("enqueued_time")) - whole_seconds(F.col("event_time"))).alias("ingest_lag_seconds"),
        keep_condition().alias("_keep"),
    )


def sales_transactions(events: DataFrame, products: DataFrame, spread: int | None = None) -> DataFrame:
    """The transactions table: one enriched row per kept sales message.

    revenue = units_sold * unit_price, unrounded; blank or missing weather
    becomes ``unknown``, other weather is lower-cased but not trimmed;
    missing holiday is 0; ``ingest_lag_seconds`` is whole seconds of arrival
    minus whole seconds of the event and may be negative.

    Copies of a message are identical rows, so messages are parsed first and
    the typed rows (not the raw bodies) are deduplicated. Dropped messages
    are filtered after that aggregate: a filter on parsed fields placed
    directly above the parse would be pushed into it and re-parse each body
    once per referenced field. ``spread`` deals the raw
    messages to that many partitions before parsing, for inputs with fewer
    file splits than cores. They are dealt by a hash of the sequence number, so
    that the deduplication still shuffles the typed rows: a range partitioning
    of the result reads its input twice, and then takes both times what that
    shuffle has stored instead of parsing every message again.
    """
    if spread:
        events = events.repartition(spread, F.hash("seq_no"))
    typed = transaction_columns(parse_sales(events)).dropDuplicates(["seq_no"])
    tx = typed.where(F.col("_keep")).drop("_keep")
    return label_categories(tx, products).select(*TX_COLUMNS)


def dropped_message_count(events: DataFrame) -> DataFrame:
    """One row with the number of distinct messages the transactions table leaves out."""
    parsed = parse_sales(events.dropDuplicates(["seq_no"]))
    return parsed.agg(F.count_if(~keep_condition()).alias("dropped"), F.count("*").alias("messages"))
