"""Result tables that streams keep current by rewriting only what new rows can change.

Results are kept in units, such as one store's hour. A micro-batch finds the units its rows can change, computes
these anew from the landed rows they need, and adds them as an increment. Readers take each unit from its newest
batch. Late rows count however late they are, and the work of a batch follows its new rows.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.column import Column
from pyspark.sql.streaming import StreamingQuery

from storepulse.operators import feeds as FD
from storepulse.operators import summaries as SM
from storepulse.streaming.increments import Increments
from storepulse.streaming.jobs import READINGS, SALES, TICKS

_HOUR, _DAY, _QUARTER = 3600, 86_400, 900


def _slot(time: Column | str, seconds: int) -> Column:
    return F.floor(F.unix_seconds(time) / seconds)


def _newest(keys: Sequence[str]) -> Callable[[DataFrame], DataFrame]:
    """Rows of each unit's newest batch."""
    def merge(rows: DataFrame) -> DataFrame:
        newest = F.max("_batch").over(Window.partitionBy(*keys))
        return rows.withColumn("_newest", newest).where("_batch = _newest").drop("_newest")
    return merge


def _results(spark: SparkSession, table_dir: str, keys: Sequence[str]) -> Increments:
    return Increments(spark, table_dir, _newest([*keys, "_slot"]), ("_day",))


def read_live(spark: SparkSession, table_dir: str, keys: Sequence[str], schema: str | None = None) -> DataFrame:
    """The current rows of a live table in units of ``keys``; ``schema`` describes it before its first batch."""
    rows = _results(spark, table_dir, keys).read()
    if rows is None:
        return spark.createDataFrame([], schema or "empty int")
    return _newest([*keys, "_slot"])(rows).drop("_batch", "_slot", "_day")


def _run(stream: DataFrame, write: Callable[[DataFrame, int], None], checkpoint: str, available_now: bool) -> StreamingQuery:
    return (stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
            .trigger(**({"availableNow": True} if available_now else {"processingTime": "30 seconds"})).start())


def _days(df: DataFrame, column: str) -> list:
    return [r[0] for r in df.select(column).distinct().collect()]


def start_window_table(tx: DataFrame, table_dir: str, checkpoint: str, build: Callable[[DataFrame], DataFrame], end: str,
                       keys: Sequence[str] = SM.SUMMARY_KEYS, available_now: bool = True) -> StreamingQuery:
    """Keep a table that ``build`` makes of five-minute windows, in units of one hour of the ``keys``.

    ``end`` names the column with a window's end. Micro-batches add partial sums of their sales. A changed hour also
    changes the next one, whose windows look back at it by up to an hour.
    """
    spark = tx.sparkSession
    windows = ["window_start", "window_end", "_slot", *SM.SUMMARY_KEYS]
    sums = ("units_sold", "revenue", "prices", "priced", "tx_count")
    parts = Increments(spark, f"{table_dir}_parts", lambda rows: rows.groupBy("_day", *windows).agg(
        *(F.sum(c).alias(c) for c in sums)).hint("rebalance", "_day").sortWithinPartitions("_slot"), ("_day",))
    results = _results(spark, table_dir, keys)

    def write(batch: DataFrame, batch_id: int) -> None:
        if not batch.isEmpty():
            refresh(batch, batch_id)
        for table in (parts, results):
            table.settle(batch_id)

    def refresh(batch: DataFrame, batch_id: int) -> None:
        own = SM.window_parts(batch).withColumns({"_slot": _slot("window_start", _HOUR), "_day": _slot("window_start", _DAY)})
        parts.add(own.hint("rebalance", "_day").sortWithinPartitions("_slot"), batch_id)
        touched = parts.added(batch_id).select(*keys, "_slot").distinct()

        def around(*hours: int) -> DataFrame:
            return touched.withColumn("_slot", F.explode(F.array(*(F.col("_slot") + F.lit(h) for h in hours)))).distinct()

        days = {d for day in _days(parts.added(batch_id), "_day") for d in (day - 1, day, day + 1)}
        needed = parts.read(before=batch_id + 1).where(F.col("_day").isin(*days))
        needed = needed.join(around(-1, 0, 1), [*keys, "_slot"], "left_semi")
        start = F.col(end) - F.expr("INTERVAL 5 MINUTES")
        rows = build(SM.merge_parts(needed)).withColumns({"_slot": _slot(start, _HOUR), "_day": _slot(start, _DAY)})
        rows = rows.join(around(0, 1), [*keys, "_slot"], "left_semi")
        results.add(rows.withColumn("_batch", F.lit(batch_id)).hint("rebalance", "_day"), batch_id)

    return _run(tx, write, checkpoint, available_now)


def start_alert_table(tx: DataFrame, tx_dir: str, table_dir: str, checkpoint: str, detect: Callable[[DataFrame], DataFrame],
                      time: str, available_now: bool = True) -> StreamingQuery:
    """Keep the alerts that ``detect`` finds in landed sales, in units of one store's hour.

    ``tx`` streams the table at ``tx_dir``, which is partitioned by ``event_date``; ``time`` names the alert's time.
    ``detect`` judges a sale by its store's sales of the hour before it, so a late sale can raise or withdraw alerts
    in its own hour and the next. An hour left without alerts gets one empty row, which replaces those it had.
    """
    spark = tx.sparkSession
    results = _results(spark, table_dir, ("store_id",))

    def write(batch: DataFrame, batch_id: int) -> None:
        touched = batch.select("store_id", _slot("event_time", _HOUR).alias("_slot")).distinct().checkpoint()

        def around(*hours: int) -> DataFrame:
            return touched.select("store_id", F.explode(F.array(*(F.col("_slot") + h for h in hours))).alias("_slot")).distinct()

        days = _days(around(-1, 0, 1).select(F.to_date(F.timestamp_seconds(F.col("_slot") * _HOUR)).alias("day")), "day")
        if days:
            sales = spark.read.parquet(tx_dir).where(F.col("event_date").isin(*days)).withColumn("_slot", _slot("event_time", _HOUR))
            found = detect(sales.join(around(-1, 0, 1), ["store_id", "_slot"], "left_semi").drop("_slot"))
            rows = around(0, 1).join(found.withColumn("_slot", _slot(time, _HOUR)), ["store_id", "_slot"], "left")
            rows = rows.withColumns({"_day": F.floor(F.col("_slot") * _HOUR / _DAY), "_batch": F.lit(batch_id)})
            results.add(rows.hint("rebalance", "_day"), batch_id)
        results.settle(batch_id)

    return _run(tx, write, checkpoint, available_now)


def read_alerts(spark: SparkSession, table_dir: str, time: str, schema: str) -> DataFrame:
    """The current alerts of a table kept by :func:`start_alert_table`; ``schema`` describes them."""
    columns = spark.createDataFrame([], schema).columns
    return read_live(spark, table_dir, ("store_id",), schema).where(F.col(time).isNotNull()).select(*columns)


def start_correlation(spark: SparkSession, sales_dir: str, readings_dir: str, ticks_dir: str, table_dir: str, checkpoint: str,
                      available_now: bool = True) -> StreamingQuery:
    """Keep the weather and stock correlation of 15-minute windows, in units of one window of a store.

    Reads the landed sales, readings and ticks as one stream. A reading or tick that arrives after its sale changes
    the windows of all sales up to 15 minutes before it, so the table equals a batch over everything landed.
    """
    tables = {"sale": (sales_dir, SALES, "sale_time", "sale_date"),
              "reading": (readings_dir, READINGS, "reading_time", "reading_date"),
              "tick": (ticks_dir, TICKS, "tick_time", "tick_date")}

    def arrivals(kind: str) -> DataFrame:
        path, schema, time, _ = tables[kind]
        store = F.lit(None).cast("string") if kind == "tick" else F.col("store_id")
        rows = spark.readStream.schema(schema).parquet(path)
        return (rows if kind == "tick" else rows.where("store_id IS NOT NULL")).select(
            store.alias("store_id"), _slot(time, _QUARTER).alias("_slot"), F.lit(kind == "sale").alias("sold"))

    def landed(kind: str, days: DataFrame) -> DataFrame:
        path, schema, _, day = tables[kind]
        return spark.read.schema(schema).parquet(path).where(F.col(day).isin(*days))

    results = _results(spark, table_dir, ("store_id",))

    def write(batch: DataFrame, batch_id: int) -> None:
        reached = F.when(F.col("sold"), F.array("_slot")).otherwise(F.array(F.col("_slot") - 1, F.col("_slot")))
        changed = batch.select("store_id", F.explode(reached).alias("_slot")).distinct().checkpoint()
        own, everywhere = changed.where("store_id IS NOT NULL"), changed.where("store_id IS NULL").select("_slot")
        days = _days(changed.select(F.to_date(F.timestamp_seconds(F.col("_slot") * _QUARTER)).alias("day")), "day")
        later = {d for x in days for d in (x, x + timedelta(1))}
        if days:
            sales = landed("sale", days).withColumn("_slot", _slot("sale_time", _QUARTER))
            stores = sales.join(own, ["store_id", "_slot"], "left_semi").unionByName(
                sales.join(everywhere, "_slot", "left_semi").join(own, ["store_id", "_slot"], "left_anti"))
            matches = FD.sale_feed_matches(stores.drop("_slot"), FD.correlation_readings(landed("reading", later)), landed("tick", later))
            start = F.col("window_end") - F.expr("INTERVAL 15 MINUTES")
            rows = FD.correlation_windows(matches).withColumns({"_slot": _slot(start, _QUARTER), "_day": _slot(start, _DAY)})
            results.add(rows.withColumn("_batch", F.lit(batch_id)).hint("rebalance", "_day"), batch_id)
        results.settle(batch_id)

    return _run(arrivals("sale").unionByName(arrivals("reading")).unionByName(arrivals("tick")), write, checkpoint, available_now)
