"""Landing a feed once: each message counts once, however late or often it is delivered.

Which numbers have landed is kept as bitmaps of 32,768 numbers each, so a message that was delayed by days is
told from a repeated one without a time limit. Brokers number messages without gaps, so these bitmaps are few and
compress to almost nothing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from storepulse.sources import folders
from storepulse.streaming.increments import Increments

#: Bitmaps (4 KB each) that every task may hold at once; for more, messages and bitmaps are shuffled.
_HELD_BITMAPS = 10_000


def _merged(bitmaps: DataFrame) -> DataFrame:
    return bitmaps.groupBy("bucket").agg(F.bitmap_or_agg("numbers").alias("numbers"))


def unseen(messages: DataFrame, key: str, seen: DataFrame | None, own: DataFrame) -> DataFrame:
    """Messages whose number isn't set in ``seen``; ``own`` has the bitmaps of the messages themselves."""
    if seen is None:
        return messages
    touched = own.select("bucket")
    relevant = _merged(seen.join(touched, "bucket", "left_semi")).withColumnRenamed("bucket", "_bucket")
    relevant = F.broadcast(relevant) if touched.count() <= _HELD_BITMAPS else relevant.hint("merge")
    placed = messages.withColumns({"_bucket": F.bitmap_bucket_number(key), "_place": F.bitmap_bit_position(key)})
    byte = F.conv(F.hex(F.substring("numbers", F.floor(F.col("_place") / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    landed = F.floor(byte / F.pow(F.lit(2), F.col("_place") % 8)) % 2 == 1
    return placed.join(relevant, "_bucket", "left").where(~F.coalesce(landed, F.lit(False))).select(*messages.columns)


def start_landing(stream: DataFrame, key: str, parse: Callable[[DataFrame], DataFrame], table_dir: str, checkpoint: str,
                  day: str, finish: Callable[[DataFrame], DataFrame] = lambda rows: rows, available_now: bool = True,
                  every: str = "30 seconds") -> StreamingQuery:
    """Append the messages of ``stream`` to the table at ``table_dir``, each number ``key`` once.

    ``parse`` gives typed rows with ``_keep``, which is false for messages to leave out. ``finish`` completes those that
    stay; its date column ``day`` partitions the table. A batch appears in the table by one rename, so a restart
    neither loses nor repeats a message, and streams that read the table see whole files only.
    """
    spark = stream.sparkSession
    seen = Increments(spark, f"{table_dir}_numbers", _merged)
    folders.make(spark, table_dir)

    def write(batch: DataFrame, batch_id: int) -> None:
        target = f"{table_dir}/batch={batch_id}"
        if not folders.exists(spark, target):
            seen.add(batch.groupBy(F.bitmap_bucket_number(key).alias("bucket")).agg(
                F.bitmap_construct_agg(F.bitmap_bit_position(key)).alias("numbers")), batch_id)
            fresh = unseen(batch, key, seen.read(before=batch_id), seen.added(batch_id))
            # Filtering after the aggregate keeps the filter from being pushed into the parse.
            rows = parse(fresh).dropDuplicates([key]).where("_keep").drop("_keep")
            folders.publish(finish(rows), target, (day,))
        seen.settle(batch_id)

    return (stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
            .trigger(**({"availableNow": True} if available_now else {"processingTime": every})).start())


def landing_report(spark: SparkSession, table_dir: str, schema: str) -> DataFrame:
    """How many distinct messages a table has been offered, and how many of them it leaves out."""
    numbers = Increments(spark, f"{table_dir}_numbers", _merged).read()
    rows = spark.read.schema(schema).parquet(table_dir).count()
    messages = 0 if numbers is None else _merged(numbers).agg(F.sum(F.bitmap_count("numbers"))).first()[0] or 0
    return spark.createDataFrame([(messages, messages - rows)], "messages bigint, dropped bigint")
