"""Table maintenance on date-partitioned catalog tables.

Row-level changes are expressed as DataFrame rewrites of the partitions they
touch. New rows go to a fresh folder; then the catalog moves each partition
there, so readers see a day's old or new rows, never a mix, and a day left
without rows is dropped.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import date, datetime
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storepulse.operators.selection import kth_smallest
from storepulse.sources.folders import names_in


def rewrite_lags(tx: DataFrame, low: int = 0, high: int = 10, modulus: int = 5) -> DataFrame:
    """Rows with ``old_lag`` and ``new_lag``: implausible lags (< low or > high) become |lag rem modulus| + 1."""
    lag = F.col("ingest_lag_seconds")
    new = F.when((lag < low) | (lag > high), F.abs(lag % modulus) + 1).otherwise(lag)
    return tx.withColumn("old_lag", lag).withColumn("new_lag", new.cast("bigint"))


def deletable(tx: DataFrame, products: DataFrame, day: date, revenue_cap: float, price_floor: float) -> DataFrame:
    """Add ``_delete``: the day's single-unit sales at or below the cap whose product is NOT IN the
    catalogue's products priced above the floor, with SQL NOT IN semantics (a NULL in the list or in the
    product keeps the row)."""
    listed = products.where(F.col("base_price") > price_floor).select(F.col("product_id").alias("_lid"))
    has_null = listed.agg(F.count_if(F.col("_lid").isNull()).alias("_nulls"))
    ids = listed.where(F.col("_lid").isNotNull()).distinct().withColumn("_in", F.lit(True))
    j = (tx.join(ids, F.col("product_id") == F.col("_lid"), "left").drop("_lid")
           .crossJoin(F.broadcast(has_null)))
    cond = ((F.to_date("event_time") == F.lit(day)) & (F.col("revenue") <= revenue_cap) & (F.col("units_sold") == 1)
            & F.col("product_id").isNotNull() & F.col("_in").isNull() & (F.col("_nulls") == 0))
    return j.withColumn("_delete", F.coalesce(cond, F.lit(False))).drop("_in", "_nulls")


def downsample_plan(tx: DataFrame) -> DataFrame:
    """Rows tagged ``_keep`` (and ``sale_date``) for trimming days above the mean daily revenue.

    A day above the target keeps floor(rows * target / day_revenue) rows
    with the smallest sequence numbers, which are unique. The last number kept
    is found by counting, so no day is sorted.
    """
    d = tx.withColumn("sale_date", F.to_date("event_time"))
    days = d.groupBy("sale_date").agg(F.count("*").alias("rows_before"), F.sum("revenue").alias("revenue_before"))
    target = days.agg(F.avg("revenue_before").alias("_target"))
    days = days.crossJoin(F.broadcast(target)).withColumn(
        "_keep_count", F.when(F.col("revenue_before") > F.col("_target"),
                              F.floor(F.col("rows_before") * F.col("_target") / F.col("revenue_before"))))
    cut = days.where("_keep_count IS NOT NULL").select("sale_date", F.col("_keep_count").alias("k"))
    last = kth_smallest(d, "sale_date", "seq_no", cut.where("k > 0"))
    # One row per day; a day that keeps nothing has no last number.
    limits = cut.join(last, "sale_date", "left").select("sale_date", F.coalesce("threshold", F.lit(-2**63)).alias("_last"))
    return (d.join(F.broadcast(limits), "sale_date", "left")
             .withColumn("_keep", F.col("_last").isNull() | (F.col("seq_no") <= F.col("_last"))).drop("_last"))


def downsample_report(tagged: DataFrame) -> DataFrame:
    """Per day: rows and revenue before and after trimming."""
    return (tagged.groupBy("sale_date")
              .agg(F.count("*").alias("rows_before"), F.count_if("_keep").alias("rows_kept"),
                   F.sum("revenue").alias("revenue_before"),
                   F.coalesce(F.sum(F.when(F.col("_keep"), F.col("revenue"))), F.lit(0.0)).alias("revenue_kept")))


@contextmanager
def maintained_table(rows: DataFrame, column: str, folder: str) -> Iterator[str]:
    """The name of a catalog table of ``rows`` partitioned by ``column``, which leaves the catalog at the end."""
    name = f"maintained_{uuid4().hex[:12]}"
    rows.write.partitionBy(column).format("parquet").option("path", folder).saveAsTable(name)
    try:
        yield name
    finally:
        rows.sparkSession.sql(f"DROP TABLE IF EXISTS {name}")


def swap_partitions(name: str, column: str, rows: DataFrame, values: Sequence, folder: str) -> None:
    """Make ``rows`` the new content of the partitions ``column = v`` of a catalog table, for each v in ``values``.

    The rows are written to ``folder``, which must be new, and may come from the table itself. Values without rows
    lose their partition; other partitions are untouched.
    """
    spark = rows.sparkSession
    rows.where(F.col(column).isin(*values)).write.partitionBy(column).parquet(folder)
    written = set(names_in(spark, folder))
    for v in values:
        spec = f"PARTITION ({column}='{v}')"
        if f"{column}={v}" in written:
            spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS {spec}")
            spark.sql(f"ALTER TABLE {name} {spec} SET LOCATION '{folder}/{column}={v}'")
        else:
            spark.sql(f"ALTER TABLE {name} DROP IF EXISTS {spec}")
    spark.catalog.refreshTable(name)


def drop_partitions_before(spark: SparkSession, name: str, column: str, day: date) -> None:
    """Drop the partitions of a catalog table whose date ``column`` lies before ``day``; no other file is touched."""
    specs = [dict(x.split("=", 1) for x in row[0].split("/")) for row in spark.sql(f"SHOW PARTITIONS {name}").collect()]
    expired = [", ".join(f"{k}='{v}'" for k, v in x.items()) for x in specs if x[column] < day.isoformat()]
    if expired:
        spark.sql(f"ALTER TABLE {name} DROP IF EXISTS {', '.join(f'PARTITION ({x})' for x in expired)}")


def purge_expired(spark: SparkSession, name: str, column: str, cutoff: datetime, time: str | None = None) -> None:
    """Remove rows older than ``cutoff`` from a catalog table partitioned by the date ``column``.

    Whole partitions are dropped. With a ``time`` column, the partition of the cutoff's own day is rewritten
    without its earlier rows.
    """
    drop_partitions_before(spark, name, column, cutoff.date())
    if time and cutoff.time() != datetime.min.time():
        day = spark.table(name).where(F.col(column) == F.lit(cutoff.date()))
        rest = day.where(F.coalesce(F.col(time) >= F.lit(cutoff).cast("timestamp"), F.lit(True))).checkpoint()
        spark.sql(f"INSERT OVERWRITE {name} PARTITION ({column}='{cutoff.date()}') SELECT * FROM {{rest}}",
                  rest=rest.drop(column))


def expired_split(df: DataFrame, expired: Column) -> DataFrame:
    """Counts of expired and kept rows."""
    return df.agg(F.count_if(expired).alias("deleted_rows"), F.count_if(~expired).alias("kept_rows"))
