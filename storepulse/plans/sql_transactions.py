"""Reference SQL (DuckDB dialect) for the transactions table and reports built on it.

These statements restate what the Spark jobs compute, over the raw tables
registered as views under their table names. Tests run them in DuckDB and
compare results with the Spark jobs.
"""

# Raw sales messages once per sequence number, with every field typed by its JSON kind.
TYPED_MESSAGES_CTE = r"""
WITH msgs AS (
  SELECT seq_no, any_value(enqueued_time) AS enqueued_time, any_value(body) AS body
  FROM sale_events GROUP BY seq_no
), obj AS (
  SELECT * FROM msgs WHERE json_valid(body) AND json_type(body) = 'OBJECT'
), f AS (
  SELECT seq_no, enqueued_time,
    json_type(body, '$.timestamp') AS k_ts, json_extract_string(body, '$.timestamp') AS s_ts,
    json_type(body, '$.store_id') AS k_store, json_extract_string(body, '$.store_id') AS s_store,
    json_extract(body, '$.store_id')::VARCHAR AS j_store,
    json_type(body, '$.product_id') AS k_prod, json_extract_string(body, '$.product_id') AS s_prod,
    json_extract(body, '$.product_id')::VARCHAR AS j_prod,
    json_type(body, '$.quantity') AS k_q, json_extract_string(body, '$.quantity') AS s_q,
    json_type(body, '$.price') AS k_p, json_extract_string(body, '$.price') AS s_p,
    json_type(body, '$.temperature') AS k_t, json_extract_string(body, '$.temperature') AS s_t,
    json_type(body, '$.weather') AS k_w, json_extract_string(body, '$.weather') AS s_w,
    json_type(body, '$.holiday') AS k_h, json_extract_string(body, '$.holiday') AS s_h
  FROM obj
), typed AS (
  SELECT seq_no, enqueued_time,
    CASE WHEN k_ts = 'VARCHAR'
          AND regexp_full_match(s_ts, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})')
         THEN TRY_CAST(s_ts AS TIMESTAMPTZ) END AS event_time,
    CASE WHEN k_store = 'VARCHAR' THEN s_store WHEN k_store IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN j_store
         WHEN k_store = 'BOOLEAN' THEN CASE WHEN s_store = 'true' THEN 'True' ELSE 'False' END END AS store_id,
    CASE WHEN k_prod = 'VARCHAR' THEN s_prod WHEN k_prod IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN j_prod
         WHEN k_prod = 'BOOLEAN' THEN CASE WHEN s_prod = 'true' THEN 'True' ELSE 'False' END END AS product_id,
    CASE WHEN k_q IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(s_q AS BIGINT)
         WHEN k_q = 'DOUBLE' THEN TRY_CAST(trunc(s_q::DOUBLE) AS BIGINT)
         WHEN k_q = 'VARCHAR' AND regexp_full_match(trim(s_q), '[+-]?\d+') THEN TRY_CAST(trim(s_q) AS BIGINT) END AS units_sold,
    CASE WHEN k_p IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN s_p::DOUBLE
         WHEN k_p = 'VARCHAR' AND regexp_full_match(trim(s_p), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
         THEN TRY_CAST(trim(s_p) AS DOUBLE) END AS unit_price,
    CASE WHEN k_t IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN s_t::DOUBLE
         WHEN k_t = 'VARCHAR' AND regexp_full_match(trim(s_t), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
         THEN TRY_CAST(trim(s_t) AS DOUBLE) END AS temperature,
    CASE WHEN k_w IS NULL OR k_w = 'NULL' THEN NULL
         WHEN k_w = 'BOOLEAN' THEN CASE WHEN s_w = 'true' THEN 'True' ELSE 'False' END
         ELSE s_w END AS weather_text,
    CASE WHEN k_h IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(s_h AS BIGINT)
         WHEN k_h = 'DOUBLE' THEN TRY_CAST(trunc(s_h::DOUBLE) AS BIGINT)
         WHEN k_h = 'VARCHAR' AND regexp_full_match(trim(s_h), '[+-]?\d+') THEN TRY_CAST(trim(s_h) AS BIGINT) END AS holiday_value
  FROM f
)
"""

# The transactions table (tx) derived from raw sales messages with DuckDB's JSON functions.
TRANSACTIONS_SQL = TYPED_MESSAGES_CTE + r"""
SELECT t.seq_no, t.event_time, t.store_id, t.product_id, t.units_sold, t.unit_price,
  t.units_sold * t.unit_price AS revenue, t.temperature,
  CASE WHEN t.weather_text IS NULL OR trim(t.weather_text) = '' THEN 'unknown' ELSE lower(t.weather_text) END AS weather,
  coalesce(t.holiday_value, 0) AS holiday,
  coalesce(p.category, 'Other') AS category,
  t.enqueued_time,
  CAST(floor(epoch(t.enqueued_time)) AS BIGINT) - CAST(floor(epoch(t.event_time)) AS BIGINT) AS ingest_lag_seconds
FROM typed t LEFT JOIN products p ON p.product_id = t.product_id
WHERE t.event_time IS NOT NULL AND t.store_id IS NOT NULL AND t.product_id IS NOT NULL
  AND t.units_sold IS NOT NULL AND t.unit_price IS NOT NULL
"""


def with_tx(select_sql: str) -> str:
    """Prefix a statement over ``tx`` with the transactions definition."""
    body = select_sql.lstrip()
    if body.upper().startswith("WITH "):
        return f"WITH tx AS ({TRANSACTIONS_SQL}),\n{body[5:]}"
    return f"WITH tx AS ({TRANSACTIONS_SQL})\n{body}"


AS_OF = "TIMESTAMPTZ '2026-03-01 00:00:00+00'"

LATEST_SALES_SQL = with_tx("""
SELECT row_number() OVER (ORDER BY event_time DESC, seq_no DESC) AS rank_no, *
FROM tx ORDER BY event_time DESC, seq_no DESC LIMIT 1000""")

INGEST_HEALTH_SQL = with_tx(f"""
SELECT time_bucket(INTERVAL 5 MINUTE, event_time) AS time_bucket, count(*) AS events_processed,
  avg(abs(ingest_lag_seconds))::DOUBLE AS avg_latency_seconds, max(abs(ingest_lag_seconds)) AS max_latency_seconds,
  min(abs(ingest_lag_seconds)) AS min_latency_seconds, count(DISTINCT store_id) AS active_stores,
  count(DISTINCT product_id) AS active_products, count(DISTINCT category) AS active_categories,
  sum(revenue) AS total_revenue,
  CASE WHEN avg(abs(ingest_lag_seconds)) < 5 THEN 'Healthy' WHEN avg(abs(ingest_lag_seconds)) < 15 THEN 'Warning'
       ELSE 'Critical' END AS ingest_status
FROM tx WHERE event_time >= {AS_OF} - INTERVAL 24 HOUR GROUP BY 1""")

PRODUCT_PERFORMANCE_SQL = with_tx(f"""
SELECT product_id, category, count(*) AS total_transactions, sum(units_sold) AS total_units,
  sum(revenue) AS total_revenue, avg(unit_price) AS avg_price, min(unit_price) AS min_price,
  max(unit_price) AS max_price, stddev_samp(revenue) AS revenue_stddev, count(DISTINCT store_id) AS stores_selling,
  min(event_time) AS first_sale, max(event_time) AS last_sale
FROM tx WHERE event_time >= {AS_OF} - INTERVAL 24 HOUR GROUP BY product_id, category""")

STORE_COMPARISON_SQL = with_tx(f"""
SELECT store_id, CAST(event_time AS DATE) AS sale_date, hour(event_time) AS sale_hour, count(*) AS transactions,
  sum(units_sold) AS units_sold, sum(revenue) AS revenue, avg(unit_price) AS avg_price,
  count(DISTINCT product_id) AS unique_products, count(DISTINCT category) AS unique_categories,
  avg(temperature) AS avg_temperature, count(*) FILTER (WHERE holiday = 1) AS holiday_transactions
FROM tx WHERE event_time >= {AS_OF} - INTERVAL 7 DAY GROUP BY 1, 2, 3""")

WEATHER_IMPACT_SQL = with_tx(f"""
SELECT weather, CASE WHEN temperature < 20 THEN 'Cold (<20C)' WHEN temperature < 30 THEN 'Warm (20-30C)'
  ELSE 'Hot (>30C)' END AS temp_range, store_id, category, count(*) AS transactions,
  sum(revenue) AS total_revenue, avg(revenue) AS avg_revenue_per_tx, avg(units_sold)::DOUBLE AS avg_units_per_tx
FROM tx WHERE event_time >= {AS_OF} - INTERVAL 7 DAY GROUP BY 1, 2, 3, 4""")

PRODUCT_SALES_DAILY_SQL = with_tx("""
SELECT tx.product_id, p.product_name, p.category, p.base_price, s.region, s.city,
  CAST(tx.event_time AS DATE) AS sale_date, count(*) AS transactions, sum(tx.units_sold) AS units_sold,
  round(sum(tx.revenue), 2)::DECIMAL(18,2) AS revenue, round(avg(tx.unit_price), 2)::DECIMAL(10,2) AS avg_price
FROM tx JOIN products p ON p.product_id = tx.product_id JOIN stores s ON s.store_id = tx.store_id
GROUP BY 1, 2, 3, 4, 5, 6, 7""")

REGIONAL_SUMMARY_SQL = with_tx("""
SELECT s.region, s.city, CAST(tx.event_time AS DATE) AS sale_date, count(*) AS total_transactions,
  sum(units_sold) AS total_units, round(sum(revenue), 2)::DECIMAL(18,2) AS total_revenue,
  round(avg(revenue), 2)::DECIMAL(10,2) AS avg_order_value, count(DISTINCT product_id) AS unique_products,
  count(DISTINCT category) AS unique_categories, avg(temperature) AS avg_temperature
FROM tx JOIN stores s ON s.store_id = tx.store_id GROUP BY 1, 2, 3""")

PERFORMANCE_METRICS_SQL = with_tx("""
SELECT CAST(event_time AS DATE) AS metric_date, hour(event_time) AS metric_hour, count(*) AS event_count,
  round(count(*) / 3600.0, 2)::DECIMAL(10,2) AS events_per_second, min(ingest_lag_seconds) AS min_latency_sec,
  max(ingest_lag_seconds) AS max_latency_sec, round(avg(ingest_lag_seconds), 2)::DECIMAL(18,2) AS avg_latency_sec,
  round(sum(revenue), 2)::DECIMAL(18,2) AS hourly_revenue, count(DISTINCT store_id) AS active_stores,
  count(DISTINCT product_id) AS active_products,
  round(100.0 * count(*) FILTER (WHERE ingest_lag_seconds <= 5) / count(*), 2)::DECIMAL(5,2) AS sla_pct_under_5sec
FROM tx GROUP BY 1, 2""")

LATENCY_PROFILE_SQL = with_tx("""
SELECT count(*) AS total, min(ingest_lag_seconds) AS min_lag, max(ingest_lag_seconds) AS max_lag,
  avg(ingest_lag_seconds)::DOUBLE AS avg_lag, quantile_cont(ingest_lag_seconds, 0.5) AS p50,
  quantile_cont(ingest_lag_seconds, 0.95) AS p95
FROM tx""")

HOURLY_SUMMARY_REBUILD_SQL = with_tx("""
SELECT date_trunc('hour', event_time) AS window_start, date_trunc('hour', event_time) + INTERVAL 1 HOUR AS window_end,
  store_id, product_id, category, sum(units_sold) AS units_sold, sum(revenue) AS revenue, avg(unit_price) AS avg_price,
  count(*) AS tx_count, 0.0 AS prev_5m_revenue, 0.0 AS revenue_delta_5m, 0::BIGINT AS rolling_15m_units,
  0.0 AS rolling_15m_revenue
FROM tx GROUP BY 1, 2, 3, 4, 5""")

STORE_HOUR_BREAKDOWN_SQL = with_tx("""
SELECT date_trunc('hour', event_time) AS window_start, date_trunc('hour', event_time) + INTERVAL 1 HOUR AS window_end,
  store_id, count(*) AS total_events, round(sum(revenue), 2)::DECIMAL(18,2) AS total_revenue,
  round(avg(unit_price), 2)::DECIMAL(10,2) AS avg_price, sum(units_sold) AS total_units,
  array_to_string(list_sort(list(DISTINCT category)), ',') AS category_breakdown
FROM tx GROUP BY 1, 2, 3""")

KPI_SNAPSHOT_SQL = with_tx(f"""
SELECT {AS_OF} AS generated_at_utc, count(*) AS tx_count_60m, coalesce(sum(units_sold), 0) AS total_units_60m,
  coalesce(sum(revenue), 0.0) AS total_revenue_60m,
  round(coalesce(avg(unit_price), 0), 4)::DECIMAL(18,4) AS avg_unit_price_60m,
  min(event_time) AS min_event_time, max(event_time) AS max_event_time
FROM tx WHERE event_time >= {AS_OF} - INTERVAL 60 MINUTE""")

TOP_STORES_SQL = with_tx(f"""
SELECT row_number() OVER (ORDER BY sum(revenue) DESC, store_id) AS rank_no, store_id, count(*) AS tx_count_24h,
  sum(units_sold) AS total_units_24h, sum(revenue) AS total_revenue_24h,
  round(avg(unit_price), 4)::DECIMAL(18,4) AS avg_unit_price_24h
FROM tx WHERE event_time >= {AS_OF} - INTERVAL 24 HOUR GROUP BY store_id ORDER BY rank_no LIMIT 5""")

SALES_ROLLUP_SQL = with_tx("""
SELECT 'all' AS level, NULL::VARCHAR AS store_id, NULL::VARCHAR AS category, count(*) AS tx_count,
  sum(revenue) AS total_revenue, sum(units_sold) AS total_units, avg(revenue) AS avg_revenue FROM tx
UNION ALL
SELECT 'store', store_id, NULL, count(*), sum(revenue), sum(units_sold), avg(revenue) FROM tx GROUP BY store_id
UNION ALL
SELECT 'category', NULL, category, count(*), sum(revenue), sum(units_sold), avg(revenue) FROM tx GROUP BY category""")

HOT_HOLIDAY_SALES_SQL = with_tx("""
SELECT store_id, category, count(*) AS tx_count, sum(revenue) AS total_revenue
FROM tx WHERE holiday = 1 AND temperature > 30 GROUP BY 1, 2""")

TOP_PRODUCTS_SQL = with_tx("""
WITH g AS (SELECT product_id, sum(revenue) AS total_revenue, count(*) AS tx_count FROM tx GROUP BY 1
           ORDER BY total_revenue DESC, product_id LIMIT 10)
SELECT row_number() OVER (ORDER BY total_revenue DESC, g.product_id) AS rank_no, g.product_id, p.product_name,
  total_revenue, tx_count FROM g LEFT JOIN products p ON p.product_id = g.product_id""")

TOP_TRANSACTIONS_SQL = with_tx("""
SELECT row_number() OVER (ORDER BY revenue DESC, seq_no) AS rank_no, seq_no, revenue, store_id, category
FROM tx WHERE revenue > 10 ORDER BY revenue DESC, seq_no LIMIT 100""")

DAILY_PROFILE_SQL = with_tx("""
SELECT CAST(event_time AS DATE) AS sale_date, count(*) AS cnt, round(sum(revenue), 0)::DECIMAL(18,0) AS revenue,
  min(hour(event_time)) AS min_hour, max(hour(event_time)) AS max_hour,
  round(avg(revenue), 2)::DECIMAL(10,2) AS avg_order,
  round(avg(revenue), 2) > 50 OR round(avg(revenue), 2) < 20 AS unrealistic
FROM tx GROUP BY 1""")

SALES_DISTRIBUTION_SQL = with_tx("""
SELECT 'category' AS dimension, category AS value, count(*) AS cnt, sum(revenue) AS total_revenue,
  round(avg(unit_price), 2)::DECIMAL(10,2) AS avg_price, round(stddev_samp(unit_price), 2)::DECIMAL(10,2) AS std_price,
  round(avg(revenue), 2)::DECIMAL(10,2) AS avg_revenue FROM tx GROUP BY 2
UNION ALL
SELECT 'hour', CAST(hour(event_time) AS VARCHAR), count(*), sum(revenue), round(avg(unit_price), 2)::DECIMAL(10,2),
  round(stddev_samp(unit_price), 2)::DECIMAL(10,2), round(avg(revenue), 2)::DECIMAL(10,2) FROM tx GROUP BY 2
UNION ALL
SELECT 'weather', weather, count(*), sum(revenue), round(avg(unit_price), 2)::DECIMAL(10,2),
  round(stddev_samp(unit_price), 2)::DECIMAL(10,2), round(avg(revenue), 2)::DECIMAL(10,2) FROM tx GROUP BY 2""")

DERIVE_PRODUCTS_SQL = with_tx("""
SELECT product_id, 'Product ' || product_id AS product_name, category,
  round(avg(unit_price), 2)::DECIMAL(10,2) AS base_price FROM tx GROUP BY product_id, category""")

REGION_STORE_TOTALS_SQL = with_tx("""
SELECT s.region, tx.store_id, count(*) AS tx_count, sum(revenue) AS total_revenue,
  count(DISTINCT product_id) AS distinct_products
FROM tx JOIN stores s ON s.store_id = tx.store_id GROUP BY 1, 2""")

DAILY_REVENUE_TREND_SQL = with_tx("""
WITH g AS (SELECT CAST(event_time AS DATE) AS sale_date, store_id, category, sum(revenue) AS total_revenue,
  count(*) AS total_orders, avg(revenue) AS avg_order_value FROM tx GROUP BY 1, 2, 3)
SELECT *, lag(total_revenue) OVER (PARTITION BY store_id, category ORDER BY sale_date) AS prev_day_revenue,
  CASE WHEN lag(total_revenue) OVER (PARTITION BY store_id, category ORDER BY sale_date) > 0 THEN
    (total_revenue - lag(total_revenue) OVER (PARTITION BY store_id, category ORDER BY sale_date))
    / lag(total_revenue) OVER (PARTITION BY store_id, category ORDER BY sale_date) * 100 END AS dod_growth_pct
FROM g""")

DAY_OVER_DAY_GROWTH_SQL = with_tx("""
WITH d AS (
  SELECT s.region, CAST(tx.event_time AS DATE) AS sale_date, sum(revenue) AS daily_revenue,
    sum(units_sold) AS daily_quantity FROM tx JOIN stores s ON s.store_id = tx.store_id GROUP BY 1, 2
  UNION ALL
  SELECT 'ALL', CAST(event_time AS DATE), sum(revenue), sum(units_sold) FROM tx GROUP BY 2
), k AS (SELECT *, row_number() OVER (PARTITION BY region ORDER BY sale_date DESC) AS date_rank
         FROM d WHERE daily_revenue > 100)
SELECT a.region, a.sale_date, a.daily_revenue, a.daily_quantity, b.daily_revenue AS prev_revenue,
  b.sale_date AS prev_date,
  CASE WHEN b.daily_revenue > 0 THEN round((a.daily_revenue - b.daily_revenue) * 100 / b.daily_revenue, 2) END
    AS dod_growth_pct, a.date_rank
FROM k a LEFT JOIN k b ON a.region = b.region AND b.date_rank = a.date_rank + 1""")

HOURLY_SURGE_SQL = with_tx("""
WITH h AS (SELECT CAST(event_time AS DATE) AS sale_date, hour(event_time) AS hr, sum(revenue) AS rev,
  count(*) AS cnt FROM tx GROUP BY 1, 2),
s AS (SELECT *, avg(rev) OVER (PARTITION BY sale_date) AS a, stddev_samp(rev) OVER (PARTITION BY sale_date) AS sd FROM h)
SELECT sale_date, hr, rev, cnt, CASE WHEN rev > a + 2 * sd THEN 'SURGE DETECTED' ELSE 'Normal' END AS status,
  CASE WHEN sd <> 0 THEN round((rev - a) / sd, 2)::DECIMAL(5,2) END AS z_score FROM s""")

LATEST_DAY_GROWTH_SQL = with_tx("""
WITH m AS (SELECT CAST(max(event_time) AS DATE) AS latest_date FROM tx)
SELECT store_id, latest_date,
  coalesce(sum(revenue) FILTER (WHERE CAST(event_time AS DATE) = latest_date), 0.0) AS revenue_latest_day,
  coalesce(sum(revenue) FILTER (WHERE CAST(event_time AS DATE) = latest_date - 1), 0.0) AS revenue_previous_day,
  CASE WHEN coalesce(sum(revenue) FILTER (WHERE CAST(event_time AS DATE) = latest_date), 0) <> 0
        AND coalesce(sum(revenue) FILTER (WHERE CAST(event_time AS DATE) = latest_date - 1), 0) <> 0
       THEN (sum(revenue) FILTER (WHERE CAST(event_time AS DATE) = latest_date)
             - sum(revenue) FILTER (WHERE CAST(event_time AS DATE) = latest_date - 1))
            / sum(revenue) FILTER (WHERE CAST(event_time AS DATE) = latest_date - 1) END AS growth
FROM tx, m GROUP BY store_id, latest_date""")

HOLIDAY_FLAG_SQL = with_tx("""
SELECT seq_no, CAST(event_time AS DATE) AS sale_date,
  CASE WHEN CAST(event_time AS DATE) BETWEEN DATE '2026-02-16' AND DATE '2026-02-19' THEN 1 ELSE 0 END AS holiday_flag,
  holiday AS reported_holiday,
  (CASE WHEN CAST(event_time AS DATE) BETWEEN DATE '2026-02-16' AND DATE '2026-02-19' THEN 1 ELSE 0 END) <> holiday
    AS mismatch
FROM tx""")

SALES_BY_REGION_SQL = with_tx("""
SELECT seq_no, tx.store_id, product_id, category, units_sold, revenue, s.store_name, s.region, s.city, s.province,
  CAST(event_time AS DATE) AS sale_date, hour(event_time) AS sale_hour
FROM tx JOIN stores s ON s.store_id = tx.store_id""")

ORPHAN_FACTS_SQL = with_tx("""
SELECT seq_no, store_id, product_id,
  store_id NOT IN (SELECT store_id FROM stores WHERE store_id IS NOT NULL) AS missing_store,
  product_id NOT IN (SELECT product_id FROM products WHERE product_id IS NOT NULL) AS missing_product
FROM tx
WHERE store_id NOT IN (SELECT store_id FROM stores WHERE store_id IS NOT NULL)
   OR product_id NOT IN (SELECT product_id FROM products WHERE product_id IS NOT NULL)""")

SLIDING_AVERAGE_ALERTS_SQL = with_tx("""
WITH w AS (SELECT seq_no, store_id, event_time,
  avg(revenue) OVER (PARTITION BY store_id ORDER BY epoch_us(event_time)
                     RANGE BETWEEN 899999999 PRECEDING AND CURRENT ROW) AS avg_revenue_15m,
  count(*) OVER (PARTITION BY store_id ORDER BY epoch_us(event_time)
                 RANGE BETWEEN 899999999 PRECEDING AND CURRENT ROW) AS rows_15m FROM tx)
SELECT * FROM w WHERE avg_revenue_15m > 500""")

TRAINING_AGGREGATE_SQL = with_tx(f"""
SELECT CAST(event_time AS DATE) AS date, hour(event_time) AS hour, day(CAST(event_time AS DATE)) AS day_of_month,
  month(CAST(event_time AS DATE)) AS month, CASE WHEN dayofweek(CAST(event_time AS DATE)) IN (0, 6) THEN 1 ELSE 0 END AS is_weekend,
  store_id, product_id, category, avg(temperature) AS temperature,
  max(CASE WHEN weather IN ('rainy', 'stormy') THEN 1 ELSE 0 END) AS is_rainy, max(holiday) AS holiday,
  sum(units_sold) AS quantity, sum(revenue) AS revenue
FROM tx WHERE event_time >= {AS_OF} - INTERVAL 90 DAY GROUP BY 1, 2, 3, 4, 5, 6, 7, 8""")

PRICE_DRIFT_SQL = with_tx("""
WITH g AS (SELECT category,
  avg(unit_price) FILTER (WHERE CAST(event_time AS DATE) <= DATE '2026-02-21') AS b,
  stddev_samp(unit_price) FILTER (WHERE CAST(event_time AS DATE) <= DATE '2026-02-21') AS sd,
  count(*) FILTER (WHERE CAST(event_time AS DATE) <= DATE '2026-02-21') AS bn,
  avg(unit_price) FILTER (WHERE event_time >= TIMESTAMPTZ '2026-02-28 12:00:00+00') AS r,
  count(*) FILTER (WHERE event_time >= TIMESTAMPTZ '2026-02-28 12:00:00+00') AS cnt
  FROM tx GROUP BY category)
SELECT category, round(b, 2)::DECIMAL(10,2) AS baseline_price, round(r, 2)::DECIMAL(10,2) AS recent_price,
  CASE WHEN sd <> 0 THEN round((r - b) / sd, 2)::DECIMAL(8,2) END AS z_score,
  CASE WHEN b <> 0 THEN round((r - b) * 100 / b, 1)::DECIMAL(8,1) END AS pct_change,
  CASE WHEN sd <> 0 AND abs((r - b) / sd) > 2 THEN 'DRIFT' ELSE 'OK' END AS status, cnt
FROM g WHERE bn > 0 AND cnt > 0""")
