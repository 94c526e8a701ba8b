"""Reference SQL (DuckDB dialect) for the forecast-monitoring and request-log jobs."""

from storepulse.plans.sql_transactions import with_tx

# Forecasts joined to actuals of their date, hour, store and category.
FORECAST_VS_ACTUAL_SQL = with_tx("""
, a AS (SELECT CAST(event_time AS DATE) AS d, hour(event_time) AS h, store_id AS s, category AS c,
        sum(units_sold) AS q, sum(revenue) AS r FROM tx GROUP BY 1, 2, 3, 4)
SELECT f.forecast_id, f.forecast_date, f.forecast_hour,
  CAST(f.forecast_date AS TIMESTAMP) + to_hours(coalesce(f.forecast_hour, 0)) AS forecast_datetime,
  f.store_id, f.category, f.predicted_quantity, f.predicted_revenue::DOUBLE AS predicted_revenue,
  f.confidence_lower::DOUBLE AS confidence_lower, f.confidence_upper::DOUBLE AS confidence_upper,
  coalesce(a.q, 0) AS actual_quantity, coalesce(a.r, 0.0) AS actual_revenue,
  abs(f.predicted_revenue::DOUBLE - coalesce(a.r, 0.0)) AS forecast_error, f.model_version
FROM forecasts f LEFT JOIN a ON a.d = f.forecast_date AND a.h = f.forecast_hour AND a.s = f.store_id AND a.c = f.category""")

FORECAST_ACCURACY_SQL = with_tx("""
, a AS (SELECT CAST(event_time AS DATE) AS d, hour(event_time) AS h, store_id AS s, product_id AS p,
        sum(revenue) AS r FROM tx GROUP BY 1, 2, 3, 4),
j AS (SELECT f.*, f.predicted_revenue::DOUBLE AS pred, coalesce(a.r, 0.0) AS act FROM forecasts f
      LEFT JOIN a ON a.d = f.forecast_date AND a.h = f.forecast_hour AND a.s = f.store_id AND a.p = f.product_id)
SELECT forecast_id, forecast_date, forecast_hour, store_id, product_id, category, pred AS predicted_revenue,
  model_version, act AS actual_revenue, abs(pred - act) AS absolute_error,
  CASE WHEN act <> 0 THEN abs(pred - act) / act * 100 END AS pct_error,
  CASE WHEN act = 0 THEN NULL WHEN abs(pred - act) >= act THEN 0.0 ELSE 1 - abs(pred - act) / act END AS accuracy_score,
  CASE WHEN confidence_lower::DOUBLE <= act AND act <= confidence_upper::DOUBLE THEN 1 ELSE 0 END AS within_confidence
FROM j""")

FORECAST_BY_REGION_SQL = with_tx("""
, p AS (SELECT forecast_date, store_id, category, model_version, sum(predicted_revenue::DOUBLE) AS predicted_revenue,
        count(*) AS forecasts FROM forecasts WHERE store_id IS NOT NULL AND category IS NOT NULL GROUP BY 1, 2, 3, 4),
a AS (SELECT CAST(event_time AS DATE) AS d, store_id, category, sum(revenue) AS r FROM tx GROUP BY 1, 2, 3)
SELECT p.forecast_date, p.store_id, s.region, s.city, p.category, p.model_version, p.forecasts, p.predicted_revenue,
  coalesce(a.r, 0.0) AS actual_revenue
FROM p JOIN stores s ON s.store_id = p.store_id
LEFT JOIN a ON a.d = p.forecast_date AND a.store_id = p.store_id AND a.category = p.category""")

FORECAST_SPOT_CHECK_SQL = with_tx("""
, t AS (SELECT row_number() OVER (ORDER BY created_at DESC, forecast_id DESC) AS rank_no, * FROM forecasts
        WHERE predicted_revenue > 0 AND product_id IS NOT NULL ORDER BY created_at DESC, forecast_id DESC LIMIT 10)
SELECT rank_no, forecast_id, created_at, forecast_date, product_id, predicted_revenue::DOUBLE AS predicted_revenue,
  coalesce((SELECT sum(revenue) FROM tx WHERE tx.product_id = t.product_id
            AND CAST(tx.event_time AS DATE) = t.forecast_date), 0.0) AS day_actual_revenue
FROM t""")

FORECAST_KPI_SQL = with_tx("""
, a AS (SELECT CAST(event_time AS DATE) AS d, hour(event_time) AS h, store_id AS s, product_id AS p,
        sum(revenue) AS r FROM tx GROUP BY 1, 2, 3, 4),
j AS (SELECT f.*, f.predicted_revenue::DOUBLE AS pred, coalesce(a.r, 0.0) AS act FROM forecasts f
      LEFT JOIN a ON a.d = f.forecast_date AND a.h = f.forecast_hour AND a.s = f.store_id AND a.p = f.product_id),
acc AS (SELECT *, abs(pred - act) AS e, CASE WHEN act <> 0 THEN abs(pred - act) / act * 100 END AS pe,
  CASE WHEN act = 0 THEN NULL WHEN abs(pred - act) >= act THEN 0.0 ELSE 1 - abs(pred - act) / act END AS score
  FROM j WHERE CAST(forecast_date AS TIMESTAMP) + to_hours(coalesce(forecast_hour, 0)) >= TIMESTAMP '2026-02-27 00:00:00')
SELECT count(*) AS points, avg(e) AS mae, max(e) AS max_error, avg(pe) / 100 AS mape,
  avg(score) FILTER (WHERE act > 0) AS mean_accuracy FROM acc""")

METRIC_DEGRADATION_SQL = with_tx("""
, a AS (SELECT CAST(event_time AS DATE) AS d, hour(event_time) AS h, store_id AS s, category AS c,
        sum(revenue) AS r FROM tx GROUP BY 1, 2, 3, 4),
v AS (SELECT f.model_version, f.predicted_revenue::DOUBLE AS p, coalesce(a.r, 0.0) AS y,
  CAST(f.forecast_date AS TIMESTAMP) + to_hours(coalesce(f.forecast_hour, 0)) AS t
  FROM forecasts f LEFT JOIN a ON a.d = f.forecast_date AND a.h = f.forecast_hour AND a.s = f.store_id AND a.c = f.category
  WHERE f.predicted_revenue IS NOT NULL),
g AS (SELECT model_version,
  CASE WHEN t >= TIMESTAMP '2026-02-22' AND t < TIMESTAMP '2026-03-01' THEN 'recent'
       WHEN t >= TIMESTAMP '2026-02-15' AND t < TIMESTAMP '2026-02-22' THEN 'baseline' END AS per,
  count(*) AS n, avg(abs(y - p)) AS mae, sum((y - p) * (y - p)) AS sse, var_pop(y) * count(*) AS sst
  FROM v GROUP BY 1, 2),
b AS (SELECT * FROM g WHERE per = 'baseline'), r AS (SELECT * FROM g WHERE per = 'recent')
SELECT b.model_version, b.n AS baseline_n, r.n AS recent_n, b.mae AS baseline_mae, r.mae AS recent_mae,
  CASE WHEN b.sst <> 0 THEN 1 - b.sse / b.sst END AS baseline_r2, CASE WHEN r.sst <> 0 THEN 1 - r.sse / r.sst END AS recent_r2,
  (CASE WHEN b.sst <> 0 THEN 1 - b.sse / b.sst END) - (CASE WHEN r.sst <> 0 THEN 1 - r.sse / r.sst END) AS r2_drop,
  CASE WHEN b.mae <> 0 THEN (r.mae - b.mae) / b.mae END AS mae_rise,
  coalesce((CASE WHEN b.sst <> 0 THEN 1 - b.sse / b.sst END) - (CASE WHEN r.sst <> 0 THEN 1 - r.sse / r.sst END) > 0.15, false)
    OR coalesce(CASE WHEN b.mae <> 0 THEN (r.mae - b.mae) / b.mae END > 0.2, false) AS degraded
FROM b JOIN r ON b.model_version IS NOT DISTINCT FROM r.model_version""")

SHADOW_EVALUATION_SQL = """
WITH p AS (SELECT pred_revenue AS a, shadow_revenue AS b FROM model_requests
           WHERE pred_revenue IS NOT NULL AND shadow_revenue IS NOT NULL),
g AS (SELECT count(*) AS pairs, avg(a) AS pm, avg(b) AS sm, stddev_pop(a) AS ps, stddev_pop(b) AS ss,
  covar_pop(a, b) AS cov, avg(abs(a - b)) AS mad, max(abs(a - b)) AS maxd FROM p),
c AS (SELECT *, CASE WHEN ps = 0 OR ss = 0 THEN 1.0 ELSE cov / (ps * ss) END AS corr FROM g)
SELECT pairs, CASE WHEN pairs >= 50 THEN round_even(pm, 4) END AS primary_mean,
  CASE WHEN pairs >= 50 THEN round_even(sm, 4) END AS shadow_mean,
  CASE WHEN pairs >= 50 THEN round_even(ps, 4) END AS primary_std,
  CASE WHEN pairs >= 50 THEN round_even(ss, 4) END AS shadow_std,
  CASE WHEN pairs >= 50 THEN round_even(mad, 4) END AS mean_abs_diff,
  CASE WHEN pairs >= 50 THEN round_even(maxd, 4) END AS max_abs_diff,
  CASE WHEN pairs >= 50 THEN round_even(corr, 4) END AS correlation,
  CASE WHEN pairs < 50 THEN 'INSUFFICIENT_DATA' WHEN corr > 0.95 AND mad < 0.1 * pm THEN 'PROMOTE_SHADOW'
       WHEN corr < 0.7 OR mad > 0.3 * pm THEN 'REJECT_SHADOW' ELSE 'EXTEND_TESTING' END AS decision
FROM c"""

REQUEST_ALERTS_SQL = """
WITH w AS (
  SELECT e AS window_end, count(*) AS requests, avg(duration_ms) AS mean_duration_ms,
    count(*) FILTER (WHERE status_code >= 500) AS failures
  FROM (SELECT *, unnest([time_bucket(INTERVAL 5 MINUTE, received_at) + INTERVAL 5 MINUTE,
                          time_bucket(INTERVAL 5 MINUTE, received_at) + INTERVAL 10 MINUTE,
                          time_bucket(INTERVAL 5 MINUTE, received_at) + INTERVAL 15 MINUTE]) AS e FROM model_requests)
  GROUP BY e)
SELECT window_end, 'slow_requests' AS alert_type, mean_duration_ms::DOUBLE AS value, requests FROM w
WHERE mean_duration_ms > 120000
UNION ALL
SELECT window_end, 'failed_requests', failures::DOUBLE, requests FROM w WHERE failures > 10"""
