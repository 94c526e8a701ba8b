"""Reference SQL (DuckDB dialect) for the live summaries, alerts and feed jobs."""

from storepulse.plans.sql_transactions import AS_OF, TYPED_MESSAGES_CTE, with_tx

# Five-minute windows on the adjusted time: the later of event time and arrival minus 60 seconds.
SUMMARY_CTE = """
, w AS (SELECT *, greatest(event_time, enqueued_time - INTERVAL 60 SECOND) AS wt FROM tx),
win AS (SELECT time_bucket(INTERVAL 5 MINUTE, wt) AS window_start,
  time_bucket(INTERVAL 5 MINUTE, wt) + INTERVAL 5 MINUTE AS window_end, store_id, product_id, category,
  sum(units_sold) AS units_sold, sum(revenue) AS revenue, avg(unit_price) AS avg_price, count(*) AS tx_count
  FROM w GROUP BY 1, 2, 3, 4, 5),
summary AS (SELECT window_start, window_end, store_id, product_id, category, units_sold, revenue, avg_price, tx_count,
  CASE WHEN lag(window_end) OVER k IS NOT NULL AND window_end - lag(window_end) OVER k <= INTERVAL 1 HOUR
       THEN lag(revenue) OVER k ELSE 0.0 END AS prev_5m_revenue,
  revenue - CASE WHEN lag(window_end) OVER k IS NOT NULL AND window_end - lag(window_end) OVER k <= INTERVAL 1 HOUR
       THEN lag(revenue) OVER k ELSE 0.0 END AS revenue_delta_5m,
  sum(units_sold) OVER r AS rolling_15m_units, sum(revenue) OVER r AS rolling_15m_revenue
  FROM win
  WINDOW k AS (PARTITION BY store_id, product_id, category ORDER BY window_end),
         r AS (PARTITION BY store_id, product_id, category ORDER BY window_end
               RANGE BETWEEN INTERVAL 10 MINUTE PRECEDING AND CURRENT ROW))"""

SALES_WINDOW_SUMMARY_SQL = with_tx(SUMMARY_CTE + "\nSELECT * FROM summary")

REALTIME_TILES_SQL = with_tx(SUMMARY_CTE + """
SELECT window_end AS tile_time, store_id, category, sum(tx_count) AS transaction_count,
  sum(units_sold) AS total_quantity, sum(revenue) AS total_revenue,
  CASE WHEN sum(tx_count) = 0 THEN 0.0 ELSE sum(revenue) / sum(tx_count) END AS avg_order_value,
  avg(avg_price) AS avg_unit_price
FROM summary GROUP BY 1, 2, 3""")

HOURLY_TREND_SQL = with_tx(SUMMARY_CTE + f"""
SELECT window_start, window_end, store_id, category, sum(units_sold) AS total_units, sum(revenue) AS total_revenue,
  sum(tx_count) AS total_transactions, avg(avg_price) AS avg_price, count(DISTINCT product_id) AS unique_products
FROM summary WHERE window_start >= {AS_OF} - INTERVAL 3 DAY GROUP BY 1, 2, 3, 4""")

ZSCORE_ALERT_APPEND_SQL = with_tx(SUMMARY_CTE + f"""
, s AS (SELECT store_id, window_end, sum(revenue) AS total_revenue FROM summary
        WHERE window_end >= {AS_OF} - INTERVAL 24 HOUR GROUP BY 1, 2),
z AS (SELECT *, avg(total_revenue) OVER h AS m, stddev_samp(total_revenue) OVER h AS sd FROM s
      WINDOW h AS (PARTITION BY store_id ORDER BY window_end ROWS BETWEEN 12 PRECEDING AND 1 PRECEDING)),
a AS (SELECT window_end AS alert_time, store_id, CASE WHEN total_revenue > m THEN 'spike' ELSE 'dip' END AS type,
        CASE WHEN sd = 0 THEN 0.0 ELSE abs(total_revenue - m) / sd END AS value FROM z WHERE sd IS NOT NULL)
SELECT * FROM a WHERE value >= 2.5
  AND (alert_time, store_id, type) NOT IN (SELECT (alert_time, store_id, type) FROM alert_log)""")

WEATHER_CLEAN_CTE = """
r AS (SELECT * FROM weather_events QUALIFY row_number() OVER (PARTITION BY reading_id ORDER BY reading_id) = 1),
readings AS (SELECT reading_id, TRY_CAST(event_ts AS TIMESTAMPTZ) AS reading_time, store_id, temperature, humidity_pct,
  weather AS weather_raw,
  CASE lower(trim(weather)) WHEN 'clear' THEN 'sunny' WHEN 'clouds' THEN 'cloudy' WHEN 'rain' THEN 'rainy'
    WHEN 'drizzle' THEN 'rainy' WHEN 'thunderstorm' THEN 'stormy' WHEN 'mist' THEN 'foggy' WHEN 'fog' THEN 'foggy'
    WHEN 'haze' THEN 'foggy' WHEN 'smoke' THEN 'foggy' ELSE 'unknown' END AS weather_norm
  FROM r WHERE regexp_full_match(event_ts, '\\d{4}-\\d{2}-\\d{2}T\\d{2}:\\d{2}:\\d{2}(\\.\\d+)?(Z|[+-]\\d{2}:\\d{2})')
    AND TRY_CAST(event_ts AS TIMESTAMPTZ) IS NOT NULL)"""

WEATHER_FEED_CLEAN_SQL = "WITH " + WEATHER_CLEAN_CTE + "\nSELECT * FROM readings"

STOCK_FEED_CLEAN_SQL = """
SELECT tick_id, TRY_CAST(event_ts AS TIMESTAMPTZ) AS tick_time, symbol AS stock_symbol, price AS stock_price
FROM stock_ticks
WHERE regexp_full_match(event_ts, '\\d{4}-\\d{2}-\\d{2}T\\d{2}:\\d{2}:\\d{2}(\\.\\d+)?(Z|[+-]\\d{2}:\\d{2})')
  AND TRY_CAST(event_ts AS TIMESTAMPTZ) IS NOT NULL AND price IS NOT NULL"""

WEATHER_AS_OF_JOIN_SQL = with_tx(", " + WEATHER_CLEAN_CTE + """,
m AS (SELECT tx.seq_no, tx.store_id, tx.event_time, r.reading_id, r.temperature, r.weather_norm, r.reading_time,
        row_number() OVER (PARTITION BY tx.seq_no ORDER BY r.reading_time DESC, r.reading_id DESC) AS rn
      FROM tx LEFT JOIN readings r ON r.store_id = tx.store_id AND r.reading_time <= tx.event_time)
SELECT seq_no, store_id, event_time, reading_id,
  CASE WHEN reading_id IS NULL THEN 30.0 ELSE temperature END AS weather_temperature,
  coalesce(weather_norm, 'unknown') AS weather,
  CAST(floor((epoch_us(event_time) - epoch_us(reading_time)) / 1000000) AS BIGINT) AS age_seconds,
  coalesce(floor((epoch_us(event_time) - epoch_us(reading_time)) / 1000000) > 600, true) AS is_stale
FROM m WHERE rn = 1""")

HOPPING_SUMMARY_SQL = with_tx("""
, w AS (SELECT *, greatest(event_time, enqueued_time - INTERVAL 60 SECOND) AS wt FROM tx),
e AS (SELECT *, unnest([time_bucket(INTERVAL 5 MINUTE, wt) + INTERVAL 5 MINUTE,
                        time_bucket(INTERVAL 5 MINUTE, wt) + INTERVAL 10 MINUTE,
                        time_bucket(INTERVAL 5 MINUTE, wt) + INTERVAL 15 MINUTE]) AS window_end FROM w)
SELECT window_end - INTERVAL 15 MINUTE AS window_start, window_end, store_id, product_id, sum(units_sold) AS units_sold,
  sum(revenue) AS revenue, count(*) AS tx_count
FROM e GROUP BY window_end, store_id, product_id""")

# Sales need a time, store, quantity and price; readings and ticks need a parseable time (ticks a price too).
WEATHER_SALES_CORRELATION_SQL = TYPED_MESSAGES_CTE + """,
sales AS (SELECT seq_no, store_id, event_time AS sale_time, units_sold, unit_price, units_sold * unit_price AS revenue
  FROM typed WHERE event_time IS NOT NULL AND store_id IS NOT NULL AND units_sold IS NOT NULL AND unit_price IS NOT NULL),
rd AS (SELECT * FROM weather_events QUALIFY row_number() OVER (PARTITION BY reading_id ORDER BY reading_id) = 1),
readings AS (SELECT store_id, TRY_CAST(event_ts AS TIMESTAMPTZ) AS reading_time, temperature,
  CASE WHEN weather IS NULL OR trim(weather) = '' THEN 'unknown' ELSE lower(weather) END AS label FROM rd
  WHERE regexp_full_match(event_ts, '\\d{4}-\\d{2}-\\d{2}T\\d{2}:\\d{2}:\\d{2}(\\.\\d+)?(Z|[+-]\\d{2}:\\d{2})')
    AND TRY_CAST(event_ts AS TIMESTAMPTZ) IS NOT NULL),
ticks AS (SELECT TRY_CAST(event_ts AS TIMESTAMPTZ) AS tick_time, symbol, price FROM stock_ticks
  WHERE regexp_full_match(event_ts, '\\d{4}-\\d{2}-\\d{2}T\\d{2}:\\d{2}:\\d{2}(\\.\\d+)?(Z|[+-]\\d{2}:\\d{2})')
    AND TRY_CAST(event_ts AS TIMESTAMPTZ) IS NOT NULL AND price IS NOT NULL),
sr AS (SELECT s.seq_no, r.label, sum(r.temperature) AS ts, count(r.temperature) AS tn FROM sales s
  JOIN readings r ON r.store_id = s.store_id AND r.reading_time >= s.sale_time
   AND r.reading_time <= s.sale_time + INTERVAL 15 MINUTE GROUP BY 1, 2),
st AS (SELECT s.seq_no, sum(t.price) AS ps, count(*) AS pn, max(t.symbol) AS sym FROM sales s
  JOIN ticks t ON t.tick_time >= s.sale_time AND t.tick_time <= s.sale_time + INTERVAL 15 MINUTE GROUP BY 1),
j AS (SELECT s.*, sr.label, sr.ts, sr.tn, st.ps, st.pn, st.sym FROM sales s LEFT JOIN sr USING (seq_no)
  LEFT JOIN st USING (seq_no)),
g AS (SELECT time_bucket(INTERVAL 15 MINUTE, sale_time) + INTERVAL 15 MINUTE AS window_end, store_id, label AS weather,
  CASE WHEN sum(tn) > 0 THEN sum(ts) / sum(tn) END AS avg_temperature,
  CASE WHEN sum(pn) > 0 THEN sum(ps) / sum(pn) END AS avg_stock_price, max(sym) AS stock_symbol,
  sum(revenue) AS total_revenue, sum(units_sold) AS total_units, count(*) AS tx_count, avg(unit_price) AS avg_unit_price
  FROM j GROUP BY 1, 2, 3)
SELECT *, CASE WHEN avg_temperature >= 32 AND total_revenue > 5000 THEN 'hot_weather_high_revenue'
  WHEN avg_temperature <= 18 AND total_revenue < 3000 THEN 'cold_weather_low_revenue'
  WHEN avg_stock_price > 250 THEN 'stock_bullish_sales_watch' ELSE 'normal' END AS correlation_signal
FROM g"""
