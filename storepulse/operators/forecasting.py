"""Forecast accuracy and model monitoring.

Forecasts are compared with actual sales aggregated to the forecast grain
first (date × hour × store × category or product), then joined, so the join
never touches raw sales rows. Drift checks run on an hourly grid; each
forecast row contributes to the 24 checks whose trailing day covers it.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storepulse.functions.times import hours_after
from storepulse.sources.tables import sized_broadcast


def _money(c: str) -> Column:
    return F.col(c).cast("double")


def forecast_vs_actual(forecasts: DataFrame, tx: DataFrame) -> DataFrame:
    """Each forecast with actual units and revenue of its date, hour, store and category (0 when none)."""
    actual = (tx.groupBy(F.to_date("event_time").alias("_d"), F.hour("event_time").alias("_h"),
                         F.col("store_id").alias("_s"), F.col("category").alias("_c"))
                .agg(F.sum("units_sold").alias("_q"), F.sum("revenue").alias("_r")))
    j = forecasts.join(actual, (F.col("forecast_date") == F.col("_d")) & (F.col("forecast_hour") == F.col("_h"))
                       & (F.col("store_id") == F.col("_s")) & (F.col("category") == F.col("_c")), "left")
    pred = _money("predicted_revenue")
    act = F.coalesce(F.col("_r"), F.lit(0.0))
    return j.select(
        "forecast_id", "forecast_date", "forecast_hour",
        hours_after(F.col("forecast_date"), F.coalesce(F.col("forecast_hour"), F.lit(0))).alias("forecast_datetime"),
        "store_id", "category", "predicted_quantity", pred.alias("predicted_revenue"),
        _money("confidence_lower").alias("confidence_lower"), _money("confidence_upper").alias("confidence_upper"),
        F.coalesce(F.col("_q"), F.lit(0)).cast("bigint").alias("actual_quantity"), act.alias("actual_revenue"),
        F.abs(pred - act).alias("forecast_error"), "model_version")


def forecast_accuracy(forecasts: DataFrame, tx: DataFrame) -> DataFrame:
    """Per product forecast: absolute and % error, floored accuracy score, within-interval flag."""
    actual = (tx.groupBy(F.to_date("event_time").alias("_d"), F.hour("event_time").alias("_h"),
                         F.col("store_id").alias("_s"), F.col("product_id").alias("_p"))
                .agg(F.sum("revenue").alias("_r")))
    j = forecasts.join(actual, (F.col("forecast_date") == F.col("_d")) & (F.col("forecast_hour") == F.col("_h"))
                       & (F.col("store_id") == F.col("_s")) & (F.col("product_id") == F.col("_p")), "left")
    pred, act = _money("predicted_revenue"), F.coalesce(F.col("_r"), F.lit(0.0))
    err = F.abs(pred - act)
    return j.select(
        "forecast_id", "forecast_date", "forecast_hour", "store_id", "product_id", "category",
        pred.alias("predicted_revenue"), "model_version", act.alias("actual_revenue"), err.alias("absolute_error"),
        F.when(act != 0, err / act * 100).alias("pct_error"),
        F.when(act == 0, None).when(err >= act, 0.0).otherwise(1 - err / act).alias("accuracy_score"),
        F.when((_money("confidence_lower") <= act) & (act <= _money("confidence_upper")), 1).otherwise(0)
         .alias("within_confidence"))


def forecast_by_region(forecasts: DataFrame, tx: DataFrame, stores: DataFrame) -> DataFrame:
    """Daily predicted against actual revenue per store, region, category and model version."""
    pred = (forecasts.where(F.col("store_id").isNotNull() & F.col("category").isNotNull())
            .groupBy("forecast_date", "store_id", "category", "model_version")
            .agg(F.sum(_money("predicted_revenue")).alias("predicted_revenue"), F.count("*").alias("forecasts")))
    actual = (tx.groupBy(F.to_date("event_time").alias("forecast_date"), "store_id", "category")
                .agg(F.sum("revenue").alias("actual_revenue")))
    st = sized_broadcast(stores.select("store_id", "region", "city"))
    j = pred.join(st, "store_id").join(actual, ["forecast_date", "store_id", "category"], "left")
    return j.select("forecast_date", "store_id", "region", "city", "category", "model_version", "forecasts",
                    "predicted_revenue", F.coalesce("actual_revenue", F.lit(0.0)).alias("actual_revenue"))


def forecast_spot_check(forecasts: DataFrame, tx: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` newest positive forecasts against the whole day's revenue of their product."""
    order = [F.col("created_at").desc(), F.col("forecast_id").desc()]
    top = (forecasts.where((F.col("predicted_revenue") > 0) & F.col("product_id").isNotNull())
                    .orderBy(*order).limit(n).withColumn("rank_no", F.row_number().over(Window.orderBy(*order))))
    wanted = top.select(F.col("product_id").alias("_p"), F.col("forecast_date").alias("_d")).distinct()
    day = (tx.join(F.broadcast(wanted), (F.col("product_id") == F.col("_p")) & (F.to_date("event_time") == F.col("_d")))
             .groupBy("_p", "_d").agg(F.sum("revenue").alias("_r")))
    j = top.join(day, (F.col("product_id") == F.col("_p")) & (F.col("forecast_date") == F.col("_d")), "left")
    return j.select("rank_no", "forecast_id", "created_at", "forecast_date", "product_id",
                    _money("predicted_revenue").alias("predicted_revenue"),
                    F.coalesce("_r", F.lit(0.0)).alias("day_actual_revenue"))


def forecast_kpi(accuracy: DataFrame, as_of: datetime, hours: int = 48) -> DataFrame:
    """Points, MAE, worst error, MAPE (fraction) and mean accuracy over the last ``hours``."""
    t = hours_after(F.col("forecast_date"), F.coalesce(F.col("forecast_hour"), F.lit(0)))
    recent = accuracy.where(t >= F.lit(as_of - timedelta(hours=hours)).cast("timestamp"))
    return recent.agg(
        F.count("*").alias("points"), F.avg("absolute_error").alias("mae"), F.max("absolute_error").alias("max_error"),
        (F.avg("pct_error") / 100).alias("mape"),
        F.avg(F.when(F.col("actual_revenue") > 0, F.col("accuracy_score"))).alias("mean_accuracy"))


def error_metrics(rows: DataFrame, keys: list[str]) -> DataFrame:
    """n, MAE, MAPE % over non-zero actuals (0 if none), mean actual; rounded half to even at 4 decimals."""
    err = F.abs(F.col("actual_revenue") - F.col("predicted_revenue"))
    ape = F.when(F.abs(F.col("actual_revenue")) > 1e-9, err / F.abs(F.col("actual_revenue")) * 100)
    g = rows.groupBy(*keys).agg(F.count("*").alias("n_samples"), F.avg(err).alias("_mae"), F.avg(ape).alias("_mape"),
                                F.avg("actual_revenue").alias("_mean"))
    return g.select(*keys, "n_samples", F.bround("_mae", 4).alias("mae"),
                    F.bround(F.coalesce("_mape", F.lit(0.0)), 4).alias("mape"), F.bround("_mean", 4).alias("mean_actual"))


def drift_checks(compared: DataFrame, start: datetime, end: datetime, window_hours: int = 24,
                 min_samples: int = 24, threshold: float = 25.0, cooldown_minutes: int = 120,
                 last_trigger: datetime | None = None) -> DataFrame:
    """Hourly drift checks from ``start`` to ``end`` inclusive with a cooldown between triggers.

    A check at t uses compared rows with forecast time in [t - 24 h, t - 1 h].
    A candidate (enough samples, MAE above threshold) triggers unless an
    earlier trigger (or ``last_trigger`` from a previous run) lies within
    the cooldown. The trigger sequence is decided by folding over the sorted
    candidate times, one small array per monitor.
    """
    spark = compared.sparkSession
    grid = spark.range(1).select(F.explode(F.sequence(F.lit(start).cast("timestamp"), F.lit(end).cast("timestamp"),
                                                      F.expr("INTERVAL 1 HOUR"))).alias("check_time"))
    rows = compared.where(F.col("predicted_revenue").isNotNull()).select(
        "forecast_datetime", "actual_revenue", "predicted_revenue",
        F.explode(F.sequence(F.lit(1), F.lit(window_hours))).alias("_k"))
    rows = rows.withColumn("check_time", F.col("forecast_datetime") + F.make_dt_interval(hours=F.col("_k")))
    m = error_metrics(rows, ["check_time"])
    checks = grid.join(m, "check_time", "left").select(
        "check_time", F.coalesce("n_samples", F.lit(0)).cast("bigint").alias("n_samples"),
        F.coalesce("mae", F.lit(0.0)).alias("mae"), F.coalesce("mape", F.lit(0.0)).alias("mape"),
        F.coalesce("mean_actual", F.lit(0.0)).alias("mean_actual"))
    candidate = (F.col("n_samples") >= min_samples) & (F.col("mae") > threshold)
    cands = checks.where(candidate).agg(F.array_sort(F.collect_list(F.unix_seconds("check_time"))).alias("c"))
    cool = cooldown_minutes * 60
    init_last = F.lit(int(last_trigger.timestamp()) if last_trigger else None).cast("bigint")
    acc0 = F.struct(init_last.alias("last"), F.array().cast("array<bigint>").alias("fired"))
    folded = cands.select(F.aggregate(
        F.coalesce("c", F.array().cast("array<bigint>")), acc0,
        lambda acc, t: F.when(acc["last"].isNull() | (t - acc["last"] >= cool),
                              F.struct(t.alias("last"), F.array_append(acc["fired"], t).alias("fired")))
                        .otherwise(acc))["fired"].alias("fired"))
    fired = folded.select(F.explode("fired").alias("_t")).select(F.timestamp_seconds("_t").alias("check_time"),
                                                                 F.lit(True).alias("_fired"))
    out = checks.join(F.broadcast(fired), "check_time", "left")
    drift = F.coalesce(F.col("_fired"), F.lit(False))
    return out.select("check_time", "n_samples", "mae", "mape", "mean_actual", F.lit(float(threshold)).alias("threshold"),
                      F.when(drift, "drift_detected").otherwise("drift_check_ok").alias("event_type"),
                      drift.alias("retrain_triggered"))


def model_health(compared: DataFrame, forecasts: DataFrame, monitor: DataFrame, as_of: datetime,
                 threshold: float = 25.0, warmup_hours: int = 2, min_samples: int = 10,
                 max_mape: float = 50.0) -> DataFrame:
    """Health verdict per model version: recent error, warm-up, and the latest retraining decisions."""
    deployed = (forecasts.where(F.col("model_version").isNotNull()).groupBy("model_version")
                .agg(F.min("created_at").alias("deployed_at")))
    t = F.lit(as_of).cast("timestamp")
    recent = compared.where(F.col("predicted_revenue").isNotNull() & F.col("model_version").isNotNull()
                            & (F.col("forecast_datetime") >= t - F.expr("INTERVAL 24 HOURS"))
                            & (F.col("forecast_datetime") <= t - F.expr("INTERVAL 1 HOURS")))
    m = error_metrics(recent, ["model_version"])
    last_two = (monitor.where(F.col("event_type") == "retrain_completed")
                .orderBy(F.col("event_time").desc(), F.col("log_id").desc()).limit(2)
                .agg(F.count("*").alias("_n"),
                     F.count_if(F.get_json_object("details", "$.decision") == "REJECT").alias("_rej")))
    rejected = last_two.select(((F.col("_n") == 2) & (F.col("_rej") == 2)).alias("_rejected_twice"))
    j = deployed.join(m, "model_version", "left").crossJoin(F.broadcast(rejected))
    j = j.select("model_version", "deployed_at", F.coalesce("n_samples", F.lit(0)).cast("bigint").alias("n_samples"),
                 F.coalesce("mae", F.lit(0.0)).alias("mae"), F.coalesce("mape", F.lit(0.0)).alias("mape"),
                 "_rejected_twice")
    age = F.unix_micros(t) - F.unix_micros(F.col("deployed_at"))
    verdict = (F.when(F.col("_rejected_twice"), F.struct(F.lit("unhealthy").alias("s"), F.lit("consecutive_rejections").alias("r")))
                .when(age < warmup_hours * 3600 * 1_000_000, F.struct(F.lit("healthy").alias("s"), F.lit("warmup").alias("r")))
                .when(F.col("n_samples") < min_samples, F.struct(F.lit("healthy").alias("s"), F.lit("insufficient_data").alias("r")))
                .when(F.col("mape") > max_mape, F.struct(F.lit("unhealthy").alias("s"), F.lit("high_mape").alias("r")))
                .when(F.col("mae") > 2 * threshold, F.struct(F.lit("unhealthy").alias("s"), F.lit("high_mae").alias("r")))
                .otherwise(F.struct(F.lit("healthy").alias("s"), F.lit("ok").alias("r"))))
    return j.select("model_version", "deployed_at", "n_samples", "mae", "mape", verdict["s"].alias("status"),
                    verdict["r"].alias("reason"))


def metric_degradation(compared: DataFrame, as_of: datetime, days: int = 7, max_r2_drop: float = 0.15,
                       max_mae_rise: float = 0.2) -> DataFrame:
    """Baseline against recent MAE and R² per model version, flagging degradation."""
    t = F.lit(as_of).cast("timestamp")
    span = F.make_dt_interval(days=F.lit(days))
    ft = F.col("forecast_datetime")
    period = F.when((ft >= t - span) & (ft < t), "recent").when((ft >= t - span - span) & (ft < t - span), "baseline")
    rows = compared.where(F.col("predicted_revenue").isNotNull()).withColumn("_p", period).where(F.col("_p").isNotNull())
    err = F.col("actual_revenue") - F.col("predicted_revenue")
    g = rows.groupBy("model_version", "_p").agg(
        F.count("*").alias("n"), F.avg(F.abs(err)).alias("mae"), F.sum(err * err).alias("sse"),
        (F.var_pop("actual_revenue") * F.count("*")).alias("sst"))
    g = g.withColumn("r2", F.when(F.col("sst") != 0, 1 - F.col("sse") / F.col("sst")))
    b = g.where(F.col("_p") == "baseline").select("model_version", F.col("n").alias("baseline_n"),
                                                   F.col("mae").alias("baseline_mae"), F.col("r2").alias("baseline_r2"))
    r = g.where(F.col("_p") == "recent").select(F.col("model_version").alias("_v"), F.col("n").alias("recent_n"),
                                                 F.col("mae").alias("recent_mae"), F.col("r2").alias("recent_r2"))
    j = b.join(r, b.model_version.eqNullSafe(r._v)).drop("_v")
    drop = F.col("baseline_r2") - F.col("recent_r2")
    rise = F.when(F.col("baseline_mae") != 0, (F.col("recent_mae") - F.col("baseline_mae")) / F.col("baseline_mae"))
    return j.select("model_version", "baseline_n", "recent_n", "baseline_mae", "recent_mae", "baseline_r2", "recent_r2",
                    drop.alias("r2_drop"), rise.alias("mae_rise"),
                    F.coalesce((drop > max_r2_drop) | (rise > max_mae_rise), drop > max_r2_drop, rise > max_mae_rise,
                               F.lit(False)).alias("degraded"))
