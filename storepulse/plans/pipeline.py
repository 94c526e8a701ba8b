"""Sales pipeline jobs: the message gate, streaming ingest and fan-out, feeds and live summaries.

Streaming jobs run their queries with an ``availableNow`` trigger over the
source tables, write their sinks and checkpoints under the shared folder (or
``out_dir``), and return what the sinks hold afterwards.
"""

from __future__ import annotations

import uuid
from datetime import datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from storepulse.operators import feeds as FD
from storepulse.operators import summaries as SM
from storepulse.operators import validation as V
from storepulse.operators.ingest import TX_COLUMNS
from storepulse.operators.reports import SUMMARY_COLUMNS, sliding_average_alerts
from storepulse.plans.common import DEFAULT_AS_OF, table, transactions
from storepulse.session import work_path
from storepulse.sources.streams import read_stream, read_table_stream
from storepulse.streaming import jobs as S
from storepulse.streaming import live as L
from storepulse.streaming.landing import landing_report


def _root(spark: SparkSession, name: str, out_dir: str | None) -> str:
    return out_dir or work_path(spark, name)


def _validated(spark: SparkSession, base: str, detail: bool = False) -> DataFrame:
    return V.validate_sales(table(spark, base, "sale_events"), table(spark, base, "stores"),
                            table(spark, base, "products"), detail=detail)


def sales_event_validation(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Gate every message; rejects go to a quarantine table with their reason, valid ones onward."""
    root = _root(spark, "sales_gate", out_dir)
    gated = _validated(spark, base, detail=True).select("seq_no", "enqueued_time", "body", "is_valid", "reason")
    gated.write.mode("overwrite").partitionBy("is_valid").parquet(f"{root}/gated")
    written = spark.read.parquet(f"{root}/gated")
    return written.select("seq_no", "is_valid", "reason")


def quarantine(spark: SparkSession, gated_dir: str) -> DataFrame:
    """Rejected messages of a gate run with their reason."""
    return spark.read.parquet(gated_dir).where(~F.col("is_valid"))


def clean_valid_sales(spark: SparkSession, base: str) -> DataFrame:
    """Normalized rows of the messages that passed the gate."""
    return V.clean_valid_sales(_validated(spark, base, detail=True))


def validation_summary(spark: SparkSession, base: str) -> DataFrame:
    """Messages by validation outcome."""
    return V.validation_summary(_validated(spark, base))


def event_contract_check(spark: SparkSession, base: str) -> DataFrame:
    """Strict producer-side schema check of every message."""
    return V.check_event_contract(table(spark, base, "sale_events"))


def event_log_replay(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Replay the message log: classify lines and write malformed ones unchanged to a bad-records folder."""
    root = _root(spark, "replay", out_dir)
    status = V.replay_status(table(spark, base, "sale_events"))
    status.where(F.col("status") == "malformed").select("seq_no", "body").write.mode("overwrite").parquet(
        f"{root}/bad_records")
    return status.select("seq_no", "status", "field_count")


def _ingest(spark: SparkSession, base: str, root: str) -> None:
    """Stream the sales messages into the transactions table under ``root``."""
    S.start_transactions(read_stream(spark, base, "sale_events"), table(spark, base, "products"), f"{root}/tx",
                         f"{root}/_checkpoints/tx", spread=spark.sparkContext.defaultParallelism).awaitTermination()


def sales_stream_ingest(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Stream the raw messages into the transactions table and return its rows."""
    root = _root(spark, "ingest", out_dir)
    _ingest(spark, base, root)
    landing_report(spark, f"{root}/tx", S.TRANSACTIONS).write.mode("overwrite").json(f"{root}/ingest_report")
    return spark.read.schema(S.TRANSACTIONS).parquet(f"{root}/tx").select(*TX_COLUMNS)


def raw_event_archive(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Archive every raw message by arrival date and hour and return the archive's rows."""
    root = _root(spark, "archive", out_dir)
    q = S.start_archive(read_stream(spark, base, "sale_events"), f"{root}/raw", f"{root}/_checkpoints/raw")
    q.awaitTermination()
    return spark.read.parquet(f"{root}/raw").select("seq_no", "partition_id", "enqueued_time", "body",
                                                   "archive_date", "archive_hour")


def _landed_stream(spark: SparkSession, base: str, root: str) -> DataFrame:
    """Stream the sales messages into the transactions table under ``root``, and stream that table."""
    _ingest(spark, base, root)
    return read_table_stream(spark, f"{root}/tx", StructType.fromDDL(S.TRANSACTIONS))


#: Live tiles are kept in units of a store's category.
TILE_KEYS = ("store_id", "category")


def _start_summary(tx: DataFrame, root: str):
    return L.start_window_table(tx, f"{root}/summary", f"{root}/_checkpoints/summary", SM.with_previous_and_rolling, "window_end")


def _start_tiles(tx: DataFrame, root: str):
    return L.start_window_table(tx, f"{root}/tiles", f"{root}/_checkpoints/tiles",
                                lambda windows: SM.realtime_tiles(SM.with_previous_and_rolling(windows)), "tile_time", TILE_KEYS)


def _start_anomalies(tx: DataFrame, root: str):
    return L.start_alert_table(tx, f"{root}/tx", f"{root}/alerts", f"{root}/_checkpoints/alerts", SM.spike_and_dip,
                               "alert_time")


def sales_stream_fanout(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """One read of the messages feeds transactions; summary, tiles and alerts stream from that table.

    The sinks run side by side. Each has its own checkpoint and none reads another's output, so each can stop
    and restart on its own. Returns the row count of the transactions, summary and tiles sinks.
    """
    root = _root(spark, "fanout", out_dir)
    tx = _landed_stream(spark, base, root)
    for sink in [start(tx, root) for start in (_start_summary, _start_tiles, _start_anomalies)]:
        sink.awaitTermination()
    counts = [("transactions", spark.read.parquet(f"{root}/tx").count()),
              *((name, L.read_live(spark, f"{root}/{name}", keys).count())
                for name, keys in (("summary", SM.SUMMARY_KEYS), ("tiles", TILE_KEYS)))]
    return spark.createDataFrame(counts, "sink string, rows bigint")


def sales_window_summary(spark: SparkSession, base: str) -> DataFrame:
    """Five-minute summary with previous-window and trailing 15-minute columns."""
    return SM.sales_window_summary(transactions(spark, base))


def sales_window_summary_stream(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """The five-minute summary kept by the streaming job."""
    root = _root(spark, "summary", out_dir)
    _start_summary(_landed_stream(spark, base, root), root).awaitTermination()
    return L.read_live(spark, f"{root}/summary", SM.SUMMARY_KEYS).select(*SUMMARY_COLUMNS)


def realtime_tiles(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """One-minute tiles; also written as JSON messages for the BI push feed."""
    tiles = SM.realtime_tiles(SM.sales_window_summary(transactions(spark, base)))
    SM.tile_messages(tiles).write.mode("overwrite").json(f"{_root(spark, 'tiles', out_dir)}/messages")
    return tiles


def hourly_trend(spark: SparkSession, base: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Three-day trend rolled up to category."""
    return SM.hourly_trend(SM.sales_window_summary(transactions(spark, base)), as_of)


def zscore_alert_append(spark: SparkSession, base: str, as_of: datetime = DEFAULT_AS_OF,
                        alerts_dir: str | None = None) -> DataFrame:
    """Z-score alerts not already in the stored alert log.

    The same alerts are returned on every run; only those not appended by an
    earlier run go into the alerts table (``alerts_dir``, by default one per
    input folder), so a rerun inserts nothing more. The number inserted is
    written next to each run's rows.
    """
    import hashlib

    alerts_dir = alerts_dir or work_path(spark, f"alerts-{hashlib.md5(base.encode()).hexdigest()[:10]}", unique=False)
    stored = table(spark, base, "alert_log").select("alert_time", "store_id", "type", "value")
    found = SM.new_alerts(SM.zscore_alerts(SM.sales_window_summary(transactions(spark, base)), as_of), stored)
    found = found.checkpoint(eager=True)
    try:
        appended = spark.read.parquet(alerts_dir).select("alert_time", "store_id", "type", "value")
        to_insert = SM.new_alerts(found, appended)
    except AnalysisException:
        to_insert = found
    run_dir = f"{alerts_dir}/run={uuid.uuid4().hex}"
    to_insert.write.mode("overwrite").parquet(run_dir)
    inserted = spark.read.parquet(run_dir).count()
    spark.createDataFrame([(inserted,)], "inserted bigint").write.mode("overwrite").json(
        f"{alerts_dir}_reports/{run_dir.rsplit('=', 1)[1]}")
    return found


def sales_anomaly_alerts(spark: SparkSession, base: str) -> DataFrame:
    """Spike-and-dip alerts per store on transaction revenue."""
    return SM.spike_and_dip(transactions(spark, base))


def sales_anomaly_alerts_stream(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Spike-and-dip alerts kept by the streaming job."""
    root = _root(spark, "anomaly", out_dir)
    _start_anomalies(_landed_stream(spark, base, root), root).awaitTermination()
    return L.read_alerts(spark, f"{root}/alerts", "alert_time", "alert_time timestamp, store_id string, type string, "
                                                                "value double, score double, seq_no bigint")


def weather_feed_clean(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Stream the weather feed into the cleaned readings table and return it."""
    root = _root(spark, "weather", out_dir)
    q = S.start_weather_clean(read_stream(spark, base, "weather_events"), f"{root}/readings", f"{root}/_checkpoints")
    q.awaitTermination()
    return spark.read.schema(S.READINGS).parquet(f"{root}/readings").drop("reading_date", "batch")


def stock_feed_clean(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Stream the stock feed into the cleaned ticks table and return it."""
    root = _root(spark, "stock", out_dir)
    q = S.start_stock_clean(read_stream(spark, base, "stock_ticks"), f"{root}/ticks", f"{root}/_checkpoints")
    q.awaitTermination()
    return spark.read.schema(S.TICKS).parquet(f"{root}/ticks").drop("tick_date")


def weather_as_of_join(spark: SparkSession, base: str) -> DataFrame:
    """Each sale with the latest weather reading of its store."""
    return FD.weather_as_of(transactions(spark, base), FD.clean_weather(table(spark, base, "weather_events")))


def weather_sales_correlation(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Correlation windows kept by a stream over the landed sales, weather readings and stock ticks."""
    root = _root(spark, "correlation", out_dir)
    feeds = [S.start_correlation_sales(read_stream(spark, base, "sale_events"), f"{root}/sales", f"{root}/_cp/sales"),
             S.start_weather_clean(read_stream(spark, base, "weather_events"), f"{root}/readings", f"{root}/_cp/readings"),
             S.start_stock_clean(read_stream(spark, base, "stock_ticks"), f"{root}/ticks", f"{root}/_cp/ticks")]
    for feed in feeds:
        feed.awaitTermination()
    L.start_correlation(spark, f"{root}/sales", f"{root}/readings", f"{root}/ticks", f"{root}/table", f"{root}/_cp/table").awaitTermination()
    return L.read_live(spark, f"{root}/table", ("store_id",))


def weather_sales_correlation_batch(spark: SparkSession, base: str) -> DataFrame:
    """Correlation windows computed in one batch from the raw tables."""
    sales, readings, ticks = FD.correlation_inputs(table(spark, base, "sale_events"),
                                                   table(spark, base, "weather_events"), table(spark, base, "stock_ticks"))
    return FD.weather_sales_correlation(sales, readings, ticks)


def signal_kpi(spark: SparkSession, base: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Correlation KPI card of the last 24 hours."""
    sales, readings, ticks = FD.correlation_inputs(table(spark, base, "sale_events"),
                                                   table(spark, base, "weather_events"), table(spark, base, "stock_ticks"))
    return FD.signal_kpi(FD.weather_sales_correlation(sales, readings, ticks), as_of)


def request_alerts(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Endpoint alerts from the request log read as a stream."""
    root = _root(spark, "request_alerts", out_dir)
    S.start_request_slices(read_stream(spark, base, "model_requests"), f"{root}/slices",
                           f"{root}/_checkpoints").awaitTermination()
    return S.read_request_alerts(spark, f"{root}/slices")


def hopping_summary(spark: SparkSession, base: str) -> DataFrame:
    """Fifteen-minute windows sliding by five minutes per store and product."""
    return SM.hopping_summary(transactions(spark, base))


def sliding_average_alerts_stream(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Trailing 15-minute mean revenue alerts kept by the streaming job."""
    root = _root(spark, "sliding_alerts", out_dir)
    L.start_alert_table(_landed_stream(spark, base, root), f"{root}/tx", f"{root}/alerts", f"{root}/_checkpoints/alerts",
                        sliding_average_alerts, "event_time").awaitTermination()
    return L.read_alerts(spark, f"{root}/alerts", "event_time", "seq_no bigint, store_id string, event_time timestamp, "
                                                                "avg_revenue_15m double, rows_15m bigint")
