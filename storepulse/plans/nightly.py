"""The nightly forecast refresh: load sales, rebuild the training table, retrain, forecast, clean out old forecasts.

Each step starts only when the one before has written its table, so a failed night leaves the later tables as
they were, and a repeated one replaces its own rows.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storepulse.operators import features as FE
from storepulse.operators.boosting import BoostedModel, BoostedTrees, fit_boosted
from storepulse.operators.maintenance import drop_partitions_before
from storepulse.operators.reports import training_aggregate
from storepulse.plans import ml
from storepulse.sources.files import merge_staged_sales


def train_hourly_models(training: DataFrame, models_dir: str, trees: int = 100) -> dict:
    """Fit the revenue and the quantity model on all hourly rows and save them as a new version.

    No rows are held out, so the error behind the forecast intervals is that of the training rows.
    """
    rows = FE.calendar_features(training.withColumn("temperature", F.coalesce("temperature", F.lit(25.0))))
    vocab = {c: FE.fit_vocabulary(rows, c) for c in FE.ENCODED}
    for c in FE.ENCODED:
        rows = FE.encode(rows, c, vocab[c], f"{c}_enc")
    sides, models, metrics = [BoostedModel(t, F.lit(True), F.lit(False)) for t in ml.TARGETS], {}, []
    for t, (model, fit) in zip(ml.TARGETS, fit_boosted(rows.checkpoint(), FE.FEATURES, sides, BoostedTrees(trees))):
        models[t] = model
        metrics.append((t, fit["n_train"], 0, None, fit["train_rmse"], None, fit["train_r2"], None))
    spark = training.sparkSession
    ml.save_bundle(spark, models_dir, models, vocab, spark.createDataFrame(metrics, ml.METRICS), ml.new_version())
    return ml.load_bundle(spark, models_dir)


def refresh_forecasts(spark: SparkSession, staged_dir: str, transactions_dir: str, training_dir: str, models_dir: str,
                      forecasts: str, products: DataFrame, stores: DataFrame, as_of: datetime, hours: int = 24,
                      keep_days: int = 7, trees: int = 100) -> DataFrame:
    """Run the night's steps and describe the forecasts table afterwards.

    ``forecasts`` names a catalog table partitioned by ``run`` and ``forecast_date``. One row per date in it:
    ``kept_rows`` from earlier runs, ``new_rows`` of this one and their ``new_revenue``.
    """
    sales = merge_staged_sales(spark, staged_dir, transactions_dir, products)
    training_aggregate(sales, as_of).write.mode("overwrite").parquet(training_dir)
    bundle = train_hourly_models(spark.read.parquet(training_dir), models_dir, trees)
    run = as_of.strftime("%Y%m%dT%H%M%S")
    rows = ml.forecast_next_hours(bundle, stores, products, as_of, hours).withColumns({
        "created_at": F.current_timestamp(),
        "forecast_id": F.xxhash64(F.lit(run), "forecast_date", "forecast_hour", "store_id", "product_id")})
    columns = [c for c in spark.table(forecasts).columns if c != "run"]
    spark.sql(f"INSERT OVERWRITE {forecasts} PARTITION (run='{run}', forecast_date) SELECT * FROM {{rows}}",
              rows=rows.select(*columns))
    drop_partitions_before(spark, forecasts, "forecast_date", as_of.date() - timedelta(days=keep_days))
    new = F.col("run") == run
    return spark.table(forecasts).groupBy("forecast_date").agg(
        F.count_if(~new).alias("kept_rows"), F.count_if(new).alias("new_rows"),
        F.sum(F.when(new, F.col("predicted_revenue"))).cast("double").alias("new_revenue"))
