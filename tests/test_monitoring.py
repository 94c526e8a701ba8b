"""Forecast-monitoring and request-log jobs: reference SQL and brute-force checks."""

from __future__ import annotations

import datetime as dt
import hashlib
import json

import pytest
from storepulse.operators import forecasting as FC


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def base(request, data_root, odd_dir):
    return odd_dir if request.param == "odd" else f"{data_root}/{request.param}"


def _py_int(v):
    if isinstance(v, bool):
        return int(v)
    if isinstance(v, (int, float)):
        return int(v)
    if isinstance(v, str):
        return int(v.strip())
    raise TypeError


def _py_validate(body: str):
    try:
        data = json.loads(body)
    except Exception:
        data = None
    if not isinstance(data, dict):
        return "Request body must be a JSON object"
    errors = [f"Missing required field: {f}" for f in ("hour", "month", "store_id", "product_id") if f not in data]
    if errors:
        return "; ".join(errors)
    for f, lo, hi in (("hour", 0, 23), ("day_of_month", 1, 31), ("month", 1, 12), ("is_weekend", 0, 1),
                      ("is_rainy", 0, 1), ("holiday", 0, 1)):
        if f in data:
            try:
                v = _py_int(data[f])
            except (TypeError, ValueError):
                errors.append(f"{f} must be an integer")
                continue
            if v < lo or v > hi:
                errors.append(f"{f} must be between {lo} and {hi}")
    if "temperature" in data:
        try:
            float(data["temperature"])
        except (TypeError, ValueError):
            errors.append("temperature must be a number")
    for f in ("store_id", "product_id"):
        v = data.get(f)
        if v is not None and (not isinstance(v, str) or len(v) > 50):
            errors.append(f"{f} must be a string (max 50 chars)")
    return "; ".join(errors) or None


def test_drift_metrics_on_small_rows(spark):
    # Predicted 100, 200, 300 against actual 130, 230, 330: three samples, MAE 30.
    rows = [(dt.datetime(2026, 1, 1, h), float(a), float(p)) for h, a, p in ((1, 130, 100), (2, 230, 200), (3, 330, 300))]
    df = spark.createDataFrame(rows, "forecast_datetime timestamp, actual_revenue double, predicted_revenue double")
    out = FC.drift_checks(df, dt.datetime(2026, 1, 1, 4), dt.datetime(2026, 1, 1, 4)).collect()[0]
    assert out.n_samples == 3 and out.mae == 30.0 and not out.retrain_triggered
    # All-zero actuals leave MAPE at 0; no rows give zeros.
    zeros = spark.createDataFrame([(dt.datetime(2026, 1, 1, 1), 0.0, 10.0), (dt.datetime(2026, 1, 1, 1), 0.0, 0.0)],
                                  df.schema)
    z = FC.drift_checks(zeros, dt.datetime(2026, 1, 1, 2), dt.datetime(2026, 1, 1, 2)).collect()[0]
    assert z.n_samples == 2 and z.mape == 0.0
    empty = FC.drift_checks(df.limit(0), dt.datetime(2026, 1, 1, 2), dt.datetime(2026, 1, 1, 2)).collect()[0]
    assert empty.n_samples == 0 and empty.mae == 0.0
