"""Reference SQL (DuckDB dialect) for the maintenance and export jobs."""

from storepulse.plans.sql_transactions import with_tx

CONDITIONAL_UPDATE_SQL = with_tx("""
SELECT seq_no, ingest_lag_seconds AS old_lag,
  CASE WHEN ingest_lag_seconds < 0 OR ingest_lag_seconds > 10 THEN abs(ingest_lag_seconds % 5) + 1
       ELSE ingest_lag_seconds END AS new_lag
FROM tx""")

# SQL NOT IN is null-aware: a NULL in the list, or a NULL product, keeps the row.
DELETE_WHERE_NOT_IN_SQL = with_tx("""
SELECT seq_no, product_id, revenue FROM tx
WHERE CAST(event_time AS DATE) = DATE '2026-02-14' AND revenue <= 5.0 AND units_sold = 1
  AND product_id NOT IN (SELECT product_id FROM products WHERE base_price > 4)""")

DOWNSAMPLE_DAYS_SQL = with_tx("""
, d AS (SELECT CAST(event_time AS DATE) AS sale_date, count(*) AS n, sum(revenue) AS r FROM tx GROUP BY 1),
t AS (SELECT avg(r) AS target FROM d),
k AS (SELECT sale_date, CASE WHEN r > target THEN floor(n * target / r) END AS keep_count FROM d, t),
x AS (SELECT CAST(event_time AS DATE) AS sale_date, revenue,
        row_number() OVER (PARTITION BY CAST(event_time AS DATE) ORDER BY seq_no) AS pos FROM tx)
SELECT x.sale_date, count(*) AS rows_before,
  count(*) FILTER (WHERE k.keep_count IS NULL OR x.pos <= k.keep_count) AS rows_kept,
  sum(revenue) AS revenue_before,
  coalesce(sum(revenue) FILTER (WHERE k.keep_count IS NULL OR x.pos <= k.keep_count), 0.0) AS revenue_kept
FROM x JOIN k USING (sale_date) GROUP BY x.sale_date""")

REPLACE_DAYS_SQL = with_tx("""
SELECT seq_no, event_time, store_id, product_id, units_sold, unit_price,
  CASE WHEN CAST(event_time AS DATE) IN (DATE '2026-02-26', DATE '2026-02-27', DATE '2026-02-28')
       THEN round(units_sold * unit_price, 2) ELSE revenue END AS revenue, category
FROM tx""")

RETENTION_PURGE_SQL = """
SELECT 'forecasts' AS table_name, count(*) FILTER (WHERE forecast_date < DATE '2026-02-22') AS deleted_rows,
  count(*) FILTER (WHERE NOT forecast_date < DATE '2026-02-22') AS kept_rows FROM forecasts
UNION ALL
SELECT 'monitor_log', count(*) FILTER (WHERE event_time < TIMESTAMPTZ '2025-12-01 00:00:00+00'),
  count(*) FILTER (WHERE NOT event_time < TIMESTAMPTZ '2025-12-01 00:00:00+00') FROM monitor_log"""

PUBLISH_DIMENSIONS_SQL = """
SELECT 'product' AS lookup, product_id AS value, NULL::BOOLEAN AS flag FROM products
UNION ALL SELECT 'store', store_id, NULL FROM stores
UNION ALL SELECT DISTINCT 'segment', customer_segment, customer_segment IN ('Premium', 'VIP') FROM pos_orders
  WHERE customer_segment IS NOT NULL
UNION ALL SELECT DISTINCT 'payment', payment_method, payment_method <> 'Cash' FROM pos_orders
  WHERE payment_method IS NOT NULL"""
