"""Global ranks and order statistics without funnelling rows through one task.

A window with an ORDER BY but no PARTITION BY sorts every row in a single
task. :func:`with_row_index` instead range-partitions the rows on the sort
key, materializes that layout once, counts each partition (one small row
per partition), and numbers rows inside each partition from its offset.
Ranks and dense ranks are built on that index.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from storepulse.session import shared_dir


def range_partitions(df: DataFrame, target_bytes: int = 64 * 1024 * 1024) -> int:
    """Number of range partitions for ``df``: its estimated size over ``target_bytes``, at least 1 and at
    most ``spark.sql.shuffle.partitions``."""
    cap = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    try:
        size = int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes().toString())
    except Exception:
        return cap
    return max(1, min(cap, -(-size // target_bytes)))


def with_row_index(df: DataFrame, order: Sequence[Column], name: str = "row_index",
                   partitions: int | None = None) -> DataFrame:
    """Add a 1-based position of each row in ``order`` (which must be a total order).

    ``partitions`` fixes the number of range partitions (default: sized from
    the estimated input size).
    """
    spark = df.sparkSession
    shared_dir(spark)
    ranged = df.repartitionByRange(partitions or range_partitions(df), *order).withColumn("_ri_pid", F.spark_partition_id()).checkpoint()
    counts = sorted((r["_ri_pid"], r["count"]) for r in ranged.groupBy("_ri_pid").count().collect())
    offsets, running = [], 0
    for pid, n in counts:
        offsets.append((pid, running))
        running += n
    schema = StructType([StructField("_ri_pid", LongType()), StructField("_ri_off", LongType())])
    off = spark.createDataFrame([(int(p), int(o)) for p, o in offsets], schema)
    local = F.row_number().over(Window.partitionBy("_ri_pid").orderBy(*order))
    return (ranged.withColumn("_ri_pid", F.col("_ri_pid").cast("long"))
                  .join(F.broadcast(off), "_ri_pid")
                  .withColumn(name, F.col("_ri_off") + local)
                  .drop("_ri_pid", "_ri_off"))


def dense_rank_desc(df: DataFrame, value: str, name: str, groups: Sequence[str] = ()) -> DataFrame:
    """Dense rank of ``value`` descending (1 = highest), optionally within ``groups``.

    Distinct (groups, value) pairs are numbered globally; a group's ranks are
    its pair positions minus the group's first position. Equal values share
    a rank and no numbers are skipped.
    """
    shared_dir(df.sparkSession)
    df = df.checkpoint()  # a sum computed twice may differ in its last bit, and its row would find no rank
    groups = list(groups)
    gk = [f"_dr_g{i}" for i in range(len(groups))]
    keys = df.select(*[F.col(g).alias(k) for g, k in zip(groups, gk)], F.col(value).alias("_dr_v")).distinct()
    order = [F.col(k).asc_nulls_last() for k in gk] + [F.col("_dr_v").desc()]
    idx = with_row_index(keys, order, "_dr_idx")
    if groups:
        first = idx.groupBy(*gk).agg(F.min("_dr_idx").alias("_dr_first"))
        first = first.select(*[F.col(k).alias(k + "f") for k in gk], "_dr_first")
        idx = idx.join(first, [F.col(k).eqNullSafe(F.col(k + "f")) for k in gk]).select(
            *gk, "_dr_v", (F.col("_dr_idx") - F.col("_dr_first") + 1).alias("_dr_rank"))
    else:
        idx = idx.select("_dr_v", F.col("_dr_idx").alias("_dr_rank"))
    cond = [F.col(g).eqNullSafe(F.col(k)) for g, k in zip(groups, gk)] + [F.col(value) == F.col("_dr_v")]
    return (df.join(idx, cond).withColumn(name, F.col("_dr_rank").cast("int"))
              .drop(*gk, "_dr_v", "_dr_rank"))


def values_at_positions(df: DataFrame, value: str, positions: DataFrame) -> DataFrame:
    """Values of ``value`` at 1-based ascending positions given in ``positions.pos`` (NULL when out of range)."""
    vals = df.select(F.col(value).alias("_p_v")).where(F.col("_p_v").isNotNull())
    idx = with_row_index(vals, [F.col("_p_v")], "pos")
    return positions.join(idx, "pos", "left").select("pos", F.col("_p_v").alias("value"))
