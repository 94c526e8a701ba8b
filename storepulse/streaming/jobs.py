"""Streaming jobs of the sales pipeline.

All jobs write with a checkpoint so a restarted query neither loses nor
repeats rows: file sinks commit through their metadata log, and
``foreachBatch`` writers overwrite a folder named by the batch id, which
makes a replayed batch idempotent.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from storepulse.operators.feeds import clean_stock, clean_weather, correlation_sales
from storepulse.operators.ingest import TX_COLUMNS, label_categories, parse_sales, transaction_columns
from storepulse.operators.requests import alerts_from_slices, request_slices
from storepulse.streaming.landing import start_landing


def _start(df: DataFrame, path: str, checkpoint: str, available_now: bool, partition_by=None,
           processing_time: str | None = None, mode: str = "append") -> StreamingQuery:
    w = df.writeStream.format("parquet").outputMode(mode).option("checkpointLocation", checkpoint)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=processing_time or "10 seconds")
    return w.start(path)


#: The landed transactions table, whose folders name the micro-batch and the event date.
TRANSACTIONS = ("seq_no bigint, event_time timestamp, store_id string, product_id string, units_sold bigint, unit_price double, "
                "revenue double, temperature double, weather string, holiday bigint, category string, enqueued_time timestamp, "
                "ingest_lag_seconds bigint, event_date date")
#: Sales as the weather and stock correlation uses them; unlike a transaction they need no product.
SALES = ("seq_no bigint, store_id string, sale_time timestamp, units_sold bigint, unit_price double, revenue double, "
         "sale_date date")
READINGS = ("reading_id bigint, reading_time timestamp, store_id string, temperature double, humidity_pct double, "
            "weather_raw string, weather_norm string, reading_date date")
TICKS = "tick_id bigint, tick_time timestamp, stock_symbol string, stock_price double, tick_date date"


def start_transactions(raw: DataFrame, products: DataFrame, table_dir: str, checkpoint: str,
                       available_now: bool = True, spread: int | None = None) -> StreamingQuery:
    """Append transactions to ``table_dir`` partitioned by event date, each sequence number once.

    ``spread`` hash-partitions each micro-batch by sequence number before parsing (the deduplication needs that
    clustering anyway).
    """
    def parse(messages: DataFrame) -> DataFrame:
        return transaction_columns(parse_sales(messages.repartition(spread, "seq_no") if spread else messages))

    def finish(tx: DataFrame) -> DataFrame:
        return label_categories(tx, products).select(*TX_COLUMNS).withColumn("event_date", F.to_date("event_time"))

    return start_landing(raw, "seq_no", parse, table_dir, checkpoint, "event_date", finish, available_now)


def start_correlation_sales(raw: DataFrame, table_dir: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append the sales that the weather and stock correlation uses, each sequence number once."""
    def parse(messages: DataFrame) -> DataFrame:
        return correlation_sales(messages).drop("enqueued_time").withColumn("sale_date", F.to_date("sale_time"))

    return start_landing(raw, "seq_no", parse, table_dir, checkpoint, "sale_date", available_now=available_now)


def start_archive(raw: DataFrame, archive_dir: str, checkpoint: str, available_now: bool = True,
                  flush: str = "300 seconds") -> StreamingQuery:
    """Keep every raw message unchanged in folders by arrival date and hour, flushed every ``flush``."""
    out = raw.withColumn("archive_date", F.to_date("enqueued_time")).withColumn("archive_hour", F.hour("enqueued_time"))
    return _start(out, archive_dir, checkpoint, available_now, ["archive_date", "archive_hour"], processing_time=flush)


def start_weather_clean(readings: DataFrame, table_dir: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Cleaned weather readings: parseable time, one row per reading id, house labels."""
    def parse(rows: DataFrame) -> DataFrame:
        return clean_weather(rows, keep_all=True).withColumn("reading_date", F.to_date("reading_time"))

    return start_landing(readings, "reading_id", parse, table_dir, checkpoint, "reading_date", available_now=available_now)


def start_stock_clean(ticks: DataFrame, table_dir: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Cleaned stock ticks with a time and a price."""
    return _start(clean_stock(ticks).withColumn("tick_date", F.to_date("tick_time")), table_dir, checkpoint, available_now,
                  ["tick_date"])


def start_request_slices(requests: DataFrame, table_dir: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep five-minute sums of the request log, from which :func:`read_request_alerts` makes its windows.

    Each micro-batch writes its own sums, so no request is late, the newest windows are complete as of the last
    batch, and a repeated batch replaces itself.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        request_slices(batch).write.mode("overwrite").parquet(f"{table_dir}/batch={batch_id}")

    return (requests.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
            .trigger(**({"availableNow": True} if available_now else {"processingTime": "1 minute"})).start())


def read_request_alerts(spark: SparkSession, table_dir: str) -> DataFrame:
    """Alerts of all windows with requests so far; none before the first batch."""
    try:
        slices = spark.read.parquet(table_dir)
    except AnalysisException:
        slices = spark.createDataFrame([], "slice timestamp, requests bigint, duration_ms double, timed bigint, failures bigint")
    return alerts_from_slices(slices)
