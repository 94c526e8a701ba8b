"""Maintenance jobs on the transactions, forecasts, monitoring and alert tables.

Each job first lands the table it maintains (from the raw tables) under the
shared folder, then changes it the way the job would change the live table,
and returns what the job reports.
"""

from __future__ import annotations

from datetime import date, datetime, time, timedelta
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storepulse.operators import alerts as A
from storepulse.operators import maintenance as MT
from storepulse.operators import reports as R
from storepulse.plans.common import DEFAULT_AS_OF, table, transactions
from storepulse.session import work_path


def _maintained_transactions(spark: SparkSession, base: str, root: str):
    """The transactions as a catalog table of their own, for the length of a job."""
    return MT.maintained_table(transactions(spark, base).withColumn("event_date", F.to_date("event_time")), "event_date", f"{root}/tx")


def _days_where(rows: DataFrame, changed) -> list[date]:
    return [r[0] for r in rows.where(changed).select("event_date").distinct().collect()]


def conditional_update(spark: SparkSession, base: str) -> DataFrame:
    """Rewrite implausible ingest lags in the transactions table; report old and new lag per sale."""
    root = work_path(spark, "lag_rewrite")
    with _maintained_transactions(spark, base, root) as name:
        rewrite_lags(spark, name, f"{root}/rewritten")
    return MT.rewrite_lags(spark.read.parquet(f"{root}/tx")).select("seq_no", "old_lag", "new_lag")


def rewrite_lags(spark: SparkSession, name: str, folder: str) -> None:
    """Rewrite the days of a transactions table that have implausible ingest lags."""
    rows = MT.rewrite_lags(spark.table(name))
    changed = _days_where(rows, F.col("old_lag") != F.col("new_lag"))
    MT.swap_partitions(name, "event_date", rows.withColumn("ingest_lag_seconds", F.col("new_lag")).drop("old_lag", "new_lag"),
                       changed, folder)


def delete_where_not_in(spark: SparkSession, base: str, day: date = date(2026, 2, 14), revenue_cap: float = 5.0,
                        price_floor: float = 4.0) -> DataFrame:
    """Delete a day's small single-unit sales unless their product is listed; report the deleted rows."""
    root = work_path(spark, "delete_not_in")
    with _maintained_transactions(spark, base, root) as name:
        deleted = delete_small_sales(spark, name, table(spark, base, "products"), day, revenue_cap, price_floor, f"{root}/rest")
    spark.createDataFrame([(deleted.count(),)], "deleted bigint").write.mode("overwrite").json(f"{root}/report")
    return deleted


def delete_small_sales(spark: SparkSession, name: str, products: DataFrame, day: date, revenue_cap: float, price_floor: float,
                       folder: str) -> DataFrame:
    """Delete from a transactions table, of which only the partition of ``day`` is read and written."""
    rows = spark.table(name).where(F.col("event_date") == F.lit(day))
    tagged = MT.deletable(rows, products, day, revenue_cap, price_floor).checkpoint()
    MT.swap_partitions(name, "event_date", tagged.where(~F.col("_delete")).drop("_delete"), [day], folder)
    return tagged.where("_delete").select("seq_no", "product_id", "revenue")


def downsample_days(spark: SparkSession, base: str) -> DataFrame:
    """Trim days above the mean daily revenue to their earliest-ingested share; replace those partitions."""
    root = work_path(spark, "downsample")
    with _maintained_transactions(spark, base, root) as name:
        tagged = MT.downsample_plan(spark.table(name)).checkpoint()
        report = MT.downsample_report(tagged).checkpoint()
        trimmed = [r["sale_date"] for r in report.where("rows_kept < rows_before").select("sale_date").collect()]
        MT.swap_partitions(name, "event_date", tagged.where("_keep").drop("_keep", "sale_date"), trimmed, f"{root}/trimmed")
    return report


def replace_days(spark: SparkSession, base: str,
                 days=(date(2026, 2, 26), date(2026, 2, 27), date(2026, 2, 28))) -> DataFrame:
    """Restate whole days: replace only the chosen date partitions with recomputed rows."""
    root = work_path(spark, "replace_days")
    with _maintained_transactions(spark, base, root) as name:
        reload = spark.table(name).withColumn("revenue", F.round(F.col("units_sold") * F.col("unit_price"), 2))
        MT.swap_partitions(name, "event_date", reload, days, f"{root}/reloaded")
        return spark.table(name).select("seq_no", "event_time", "store_id", "product_id", "units_sold", "unit_price", "revenue",
                                        "category").checkpoint()


def retention_purge(spark: SparkSession, base: str, as_of: datetime = DEFAULT_AS_OF, forecast_days: int = 7,
                    monitor_days: int = 90) -> DataFrame:
    """Drop expired forecast and monitoring partitions; report deleted and kept rows per table."""
    root = work_path(spark, "retention")
    tables = (("forecasts", "forecast_date", None, datetime.combine(as_of.date(), time()) - timedelta(days=forecast_days)),
              ("monitor_log", "event_date", "event_time", as_of - timedelta(days=monitor_days)))
    counts = None
    for name, day, instant, cutoff in tables:
        live = f"{name}_{uuid4().hex[:12]}"
        rows = table(spark, base, name)
        rows = rows.withColumn(day, F.to_date(instant)) if instant else rows
        rows.write.partitionBy(day).format("parquet").saveAsTable(live)
        expired = F.coalesce(F.col(instant or day) < F.lit(cutoff).cast("timestamp"), F.lit(False))
        split = MT.expired_split(spark.table(live), expired).select(F.lit(name).alias("table_name"), "*").checkpoint()
        MT.purge_expired(spark, live, day, cutoff, instant)
        spark.sql(f"DROP TABLE {live}")
        counts = split if counts is None else counts.union(split)
    counts.write.mode("overwrite").json(f"{root}/purge_log")
    return counts


def alert_severity(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Every alert with severity and high-value flag, written back to the alerts table."""
    path = out_dir or work_path(spark, "alerts_with_severity")
    A.with_severity(table(spark, base, "alert_log")).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def hourly_summary_rebuild(spark: SparkSession, base: str, name: str = "sales_summary_hourly") -> DataFrame:
    """Rebuild the summary table at hourly grain and swap it in as one catalog change.

    The new contents go to a fresh folder; the table's location then moves
    to it in a single ``ALTER TABLE ... SET LOCATION``, so readers see the
    old or the new table, never a mix.
    """
    path = work_path(spark, "summary_hourly")
    R.hourly_summary(transactions(spark, base)).write.mode("overwrite").parquet(path)
    exists = spark.catalog.tableExists(name)
    if not exists:
        spark.sql(f"CREATE TABLE {name} USING parquet LOCATION '{path}'")
    else:
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
        spark.catalog.refreshTable(name)
    return spark.table(name)
