"""Folders on whatever file system Spark uses, and tables published by one rename."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession


def _path(spark: SparkSession, path: str):
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found, found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    found, fs = _path(spark, path)
    return fs.exists(found)


def names_in(spark: SparkSession, path: str) -> list[str]:
    """Names of what a folder holds; none if there is no such folder."""
    found, fs = _path(spark, path)
    return [s.getPath().getName() for s in fs.listStatus(found)] if fs.exists(found) else []


def make(spark: SparkSession, path: str) -> None:
    found, fs = _path(spark, path)
    fs.mkdirs(found)


def remove(spark: SparkSession, path: str) -> None:
    """Remove a folder; for folders that the caller made itself."""
    found, fs = _path(spark, path)
    fs.delete(found, True)


def publish(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> None:
    """Write ``df`` as the folder ``path``, which readers see either whole or not at all.

    Nothing happens to a folder that exists already.
    """
    spark = df.sparkSession
    parent, name = path.rsplit("/", 1)
    staging = f"{parent}_staging/{name}-{uuid4().hex}"
    df.write.partitionBy(*partition_by).parquet(staging)
    make(spark, parent)
    (start, fs), (end, _) = _path(spark, staging), _path(spark, path)
    if fs.exists(end) or not fs.rename(start, end) and not fs.exists(end):
        fs.delete(start, True)
        if not fs.exists(end):
            raise RuntimeError(f"could not publish {path}")
