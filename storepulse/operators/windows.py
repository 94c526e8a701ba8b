"""Window building blocks that stay balanced when one key is hot.

A trailing time window partitioned only by store would put every row of a
busy store into one task. :func:`trailing_time_window` also splits each key's
timeline into fixed time buckets; the rows a bucket needs from its
predecessor (the last ``span`` of it) are copied in as context rows, computed
over, and dropped. The result is exact for any ``span <= bucket``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def trailing_time_window(df: DataFrame, keys: Sequence[str], ts: str, span_seconds: int,
                         aggs: dict[str, Column], bucket_seconds: int = 86_400,
                         include_lower: bool = False) -> DataFrame:
    """Add one column per ``aggs`` entry computed over rows of the same keys within a trailing span.

    The frame of a row at time t holds rows with time in ``(t - span, t]``
    (``[t - span, t]`` when ``include_lower``), peers at t included.
    ``aggs`` maps output names to aggregate expressions, e.g.
    ``{"n": F.count("*")}``.
    """
    if span_seconds > bucket_seconds:
        raise ValueError("span must not exceed the bucket length")
    span_us = span_seconds * 1_000_000
    bucket_us = bucket_seconds * 1_000_000
    us = F.unix_micros(F.col(ts))
    base = df.withColumn("_tw_us", us).withColumn("_tw_bucket", F.floor(F.col("_tw_us") / bucket_us))
    own = base.withColumn("_tw_ctx", F.lit(False))
    edge = (F.col("_tw_bucket") + 1) * bucket_us - span_us
    ctx = (base.where(F.col("_tw_us") >= edge)
               .withColumn("_tw_bucket", F.col("_tw_bucket") + 1)
               .withColumn("_tw_ctx", F.lit(True)))
    lower = -span_us if include_lower else -(span_us - 1)
    w = Window.partitionBy(*keys, "_tw_bucket").orderBy("_tw_us").rangeBetween(lower, 0)
    both = own.unionByName(ctx)
    out = both.select("*", *[expr.over(w).alias(name) for name, expr in aggs.items()])
    return out.where(~F.col("_tw_ctx")).drop("_tw_us", "_tw_bucket", "_tw_ctx")
