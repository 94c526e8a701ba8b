"""Shared inputs of the jobs: raw tables and the transactions table derived from them."""

from __future__ import annotations

import hashlib
import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storepulse.operators.ingest import TX_COLUMNS, sales_transactions
from storepulse.session import shared_dir
from storepulse.sources.tables import read_table, table_path

# Reporting instant used when a job is not given one: the end of the sales period.
DEFAULT_AS_OF = datetime(2026, 3, 1, tzinfo=timezone.utc)


def table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return read_table(spark, base, name)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _code_version() -> str:
    """Hash of the code that builds the transactions table, so changed parsing rules re-land it."""
    import inspect

    from storepulse.functions import jsonfields, times
    from storepulse.operators import ingest

    return hashlib.md5("".join(inspect.getsource(m) for m in (ingest, jsonfields, times)).encode()).hexdigest()[:8]


def input_fingerprint(spark: SparkSession, base: str, names) -> str:
    """Inputs' path, size and modification time plus the code version, so a change gets a fresh table."""
    parts = [_code_version()]
    for name in names:
        p, fs = _fs(spark, table_path(base, name))
        st = fs.getContentSummary(p)
        parts.append(f"{p}:{st.getLength()}:{fs.getFileStatus(p).getModificationTime()}")
    return hashlib.md5("|".join(parts).encode()).hexdigest()[:16]


def land_transactions(spark: SparkSession, base: str) -> str:
    """Land the transactions table for ``base`` once under the shared folder and return its path.

    The table is written to a fresh folder and published by one rename, so
    readers see either no table or a complete one.
    """
    key = input_fingerprint(spark, base, ("sale_events", "products"))
    final = f"{shared_dir(spark)}/storepulse/tx/{key}"
    p, fs = _fs(spark, final)
    if fs.exists(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(final + "/_SUCCESS")):
        return final
    staging = f"{shared_dir(spark)}/storepulse/tx/_staging-{uuid.uuid4().hex}"
    events = table(spark, base, "sale_events")
    cores = spark.sparkContext.defaultParallelism
    spread = cores if events.rdd.getNumPartitions() < cores else None
    tx = sales_transactions(events, table(spark, base, "products"), spread)
    (tx.withColumn("event_date", F.to_date("event_time")).repartitionByRange("event_time")
       .sortWithinPartitions("event_time").write.mode("overwrite").partitionBy("event_date").parquet(staging))
    fs.mkdirs(p.getParent())
    if not fs.rename(_fs(spark, staging)[0], p) and not fs.exists(p):
        raise RuntimeError(f"could not publish the transactions table at {final}")
    return final


def transactions(spark: SparkSession, base: str) -> DataFrame:
    """The enriched transactions table for the raw messages in ``base`` (landed once, then read)."""
    return spark.read.parquet(land_transactions(spark, base)).select(*TX_COLUMNS)
