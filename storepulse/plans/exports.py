"""Export jobs: sales messages for a broker or push feed, and reference lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storepulse.plans.common import table, transactions
from storepulse.session import work_path
from storepulse.sources import files


def sales_message_export(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Serialize every sale as a JSON message keyed by store and write them partitioned by key."""
    messages = files.sales_messages(transactions(spark, base))
    files.write_messages(messages, out_dir or work_path(spark, "messages"))
    return messages


def publish_dimensions(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Overwrite the JSON lookup files and return one row per lookup entry."""
    products, stores, orders = table(spark, base, "products"), table(spark, base, "stores"), table(spark, base, "pos_orders")
    files.publish_dimensions(products, stores, orders, out_dir or work_path(spark, "lookups"))
    return files.dimension_lookups(products, stores, orders)
