"""Reading the text tables and landing intermediate results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.column import Column

from storepulse.session import work_path

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def read_text_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Scan one of the text tables (documents, pages, benchmark) of a folder."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def land(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once into the shared folder and read it back.

    Later stages then read files that outlive any executor, nothing above is computed twice, and joins
    see the table's true size.
    """
    path = work_path(df.sparkSession, "llm", label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores before it as long as ``df`` has such a column."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z and nothing else."""
    return F.translate(text, UPPER, UPPER.lower())
