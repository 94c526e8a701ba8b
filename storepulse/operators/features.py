"""Feature engineering for the demand models.

Per-sale rows get calendar parts, cyclic encodings, weather defaults and
integer codes for ids. Code vocabularies are the sorted distinct values of a
column; they are numbered with a distributed global index and joined back,
broadcast only when small.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storepulse.functions.numeric import md5_bucket
from storepulse.operators.ranking import with_row_index
from storepulse.sources.tables import sized_broadcast

# Model inputs in the order the models are trained with.
FEATURES = ("hour", "day_of_month", "month", "is_weekend", "hour_sin", "hour_cos", "month_sin", "month_cos",
            "store_id_enc", "product_id_enc", "category_enc", "temperature", "is_rainy", "holiday")
ENCODED = ("store_id", "product_id", "category")
RAIN_WORDS = ("rain", "rainy", "storm")


def fit_vocabulary(df: DataFrame, column: str) -> DataFrame:
    """Sorted distinct values of ``column`` with 0-based codes (``value``, ``code``)."""
    distinct = df.select(F.col(column).alias("value")).where(F.col("value").isNotNull()).distinct()
    return with_row_index(distinct, [F.col("value")], "_pos").select("value", (F.col("_pos") - 1).cast("int").alias("code"))


def encode(df: DataFrame, column: str, vocabulary: DataFrame, out: str) -> DataFrame:
    """Add ``out`` = code of ``column`` in ``vocabulary``; unseen or NULL values give -1."""
    v = sized_broadcast(vocabulary.select(F.col("value").alias(f"_{out}_v"), F.col("code").alias(f"_{out}_c")))
    return (df.join(v, F.col(column) == F.col(f"_{out}_v"), "left")
              .withColumn(out, F.coalesce(F.col(f"_{out}_c"), F.lit(-1)).cast("int"))
              .drop(f"_{out}_v", f"_{out}_c"))


def calendar_features(df: DataFrame) -> DataFrame:
    """Cyclic encodings of hour (/24) and month (/12)."""
    two_pi = 2 * math.pi
    return df.select("*", F.sin(two_pi * F.col("hour") / 24).alias("hour_sin"),
                     F.cos(two_pi * F.col("hour") / 24).alias("hour_cos"),
                     F.sin(two_pi * F.col("month") / 12).alias("month_sin"),
                     F.cos(two_pi * F.col("month") / 12).alias("month_cos"))


def sale_rows(tx: DataFrame) -> DataFrame:
    """One row per sale with calendar parts, weather defaults, ids and both targets."""
    return tx.select(
        "seq_no", F.hour("event_time").alias("hour"), F.dayofmonth("event_time").alias("day_of_month"),
        F.month("event_time").alias("month"),
        F.when(F.dayofweek("event_time").isin(1, 7), 1).otherwise(0).alias("is_weekend"),
        F.coalesce("temperature", F.lit(25.0)).alias("temperature"),
        F.when(F.lower(F.trim("weather")).isin(*RAIN_WORDS), 1).otherwise(0).alias("is_rainy"),
        "holiday", "store_id", "product_id", "category",
        F.col("units_sold").alias("quantity"), "revenue")


def training_features(tx: DataFrame, vocabularies: dict[str, DataFrame] | None = None,
                      min_rows: int = 1000) -> tuple[DataFrame, dict[str, DataFrame]]:
    """The per-sale feature matrix and the code vocabularies used to build it."""
    rows = calendar_features(sale_rows(tx))
    n = rows.count()
    if n < min_rows:
        raise ValueError(f"need at least {min_rows} sales to train, got {n}")
    vocabularies = vocabularies or {c: fit_vocabulary(rows, c) for c in ENCODED}
    for c in ENCODED:
        rows = encode(rows, c, vocabularies[c], f"{c}_enc")
    return rows.select("seq_no", *FEATURES, "quantity", "revenue"), vocabularies


def holdout(df: DataFrame, key: str = "seq_no", test_pct: int = 20) -> DataFrame:
    """Add ``is_test``: md5 of the key's text, first 8 hex digits, modulo 100, below ``test_pct``."""
    return df.withColumn("is_test", md5_bucket(F.col(key), 100) < test_pct)


def folds(df: DataFrame, k: int, key: str = "seq_no") -> DataFrame:
    """Add ``fold`` = md5-derived integer of the key modulo ``k``."""
    return df.withColumn("fold", md5_bucket(F.col(key), k).cast("int"))


def standardize(train: DataFrame, test: DataFrame, cols: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Centre and scale by the training mean and population deviation (a zero deviation only centres)."""
    stats = train.agg(*[F.avg(c).alias(f"_m_{c}") for c in cols], *[F.stddev_pop(c).alias(f"_s_{c}") for c in cols])
    stats = F.broadcast(stats)

    def apply(df: DataFrame) -> DataFrame:
        j = df.crossJoin(stats)
        scaled = [((F.col(c) - F.col(f"_m_{c}")) / F.when(F.col(f"_s_{c}") != 0, F.col(f"_s_{c}")).otherwise(1.0)).alias(c)
                  for c in cols]
        rest = [c for c in df.columns if c not in cols]
        return j.select(*rest, *scaled)

    return apply(train), apply(test)
