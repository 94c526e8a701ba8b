"""Streaming readers with explicit schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from storepulse.session import use_utc
from storepulse.sources.tables import schema_of, table_path


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def read_stream(spark: SparkSession, base_dir: str, name: str, schema: StructType | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream a table's Parquet files with its declared schema.

    A table stored as a folder is streamed as that folder; a table stored as
    one file is streamed from its parent folder filtered to that file name.
    """
    use_utc(spark)
    reader = spark.readStream.schema(schema or schema_of(name))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = table_path(base_dir, name)
    if _is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(base_dir)


def read_table_stream(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Stream a folder written by a file sink (new files only, exactly once)."""
    use_utc(spark)
    return spark.readStream.schema(schema).parquet(path)
