"""Reference SQL (DuckDB dialect) for the BI-model jobs and log reports."""

from storepulse.plans.sql_transactions import AS_OF, with_tx

# Order lines once per line_id, with revenue, region and category, as the gold tables use them.
ORDER_LINES_SQL = """
lines AS (
  SELECT o.*, o.quantity * o.unit_price AS gross,
    o.quantity * o.unit_price * coalesce(o.discount, 0) AS discount_amount,
    o.quantity * o.unit_price - o.quantity * o.unit_price * coalesce(o.discount, 0) AS revenue,
    s.region, coalesce(p.category, 'Other') AS category, p.product_name AS pname,
    CAST(o.order_time AS DATE) AS event_date, hour(o.order_time) AS event_hour
  FROM (SELECT * FROM pos_orders QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY line_id) = 1) o
  LEFT JOIN stores s ON s.store_id = o.store_id LEFT JOIN products p ON p.product_id = o.product_id
)"""

GOLD_HOURLY_CTE = ORDER_LINES_SQL + """,
hourly AS (
  SELECT event_date, event_hour, store_id, region, category, sum(revenue) AS total_revenue,
    count(DISTINCT order_id) AS order_count, sum(revenue) / count(DISTINCT order_id) AS avg_order_value,
    sum(quantity)::BIGINT AS total_quantity, count(DISTINCT product_id) AS unique_products,
    count(DISTINCT customer_id) AS unique_customers,
    CASE WHEN event_date BETWEEN DATE '2026-02-16' AND DATE '2026-02-19' THEN 1 ELSE 0 END AS is_holiday,
    avg(discount) AS avg_discount, sum(discount_amount) AS total_discount_amount,
    CAST(event_date AS TIMESTAMP) + to_hours(event_hour) AS hour_timestamp,
    CASE WHEN count(DISTINCT customer_id) = 0 THEN 0.0 ELSE sum(revenue) / count(DISTINCT customer_id) END
      AS revenue_per_customer
  FROM lines GROUP BY event_date, event_hour, store_id, region, category
)"""

GOLD_HOURLY_SQL = "WITH " + GOLD_HOURLY_CTE + "\nSELECT * FROM hourly"

GOLD_PRODUCTS_CTE = ORDER_LINES_SQL + """,
prod AS (
  SELECT product_id, any_value(pname) AS product_name, any_value(category) AS category,
    sum(revenue) AS total_revenue, count(DISTINCT order_id) AS total_orders, sum(quantity)::BIGINT AS total_quantity,
    avg(unit_price) AS avg_price, sum(revenue) / count(DISTINCT order_id) AS avg_order_value,
    count(DISTINCT customer_id) AS unique_buyers, count(DISTINCT store_id) AS stores_sold,
    min(event_date) AS first_sale_date, max(event_date) AS last_sale_date,
    count(DISTINCT event_date) AS days_active,
    avg(CASE WHEN viral_prob IS NOT NULL THEN CASE WHEN viral_prob >= 0.5 THEN 1.0 ELSE 0.0 END END) AS viral_rate,
    avg(viral_prob) AS avg_viral_prob
  FROM lines GROUP BY product_id
), gprod AS (
  SELECT product_id, product_name, category, total_revenue, total_orders, total_quantity, avg_price, avg_order_value,
    unique_buyers, stores_sold, first_sale_date, last_sale_date,
    dense_rank() OVER (PARTITION BY category ORDER BY total_revenue DESC) AS category_rank, days_active,
    total_orders / days_active AS orders_per_day, viral_rate, avg_viral_prob
  FROM prod
)"""

GOLD_PRODUCTS_SQL = "WITH " + GOLD_PRODUCTS_CTE + "\nSELECT * FROM gprod"

GOLD_CUSTOMERS_CTE = ORDER_LINES_SQL + """,
c AS (SELECT * FROM lines WHERE customer_id IS NOT NULL),
base AS (
  SELECT customer_id, arg_max_null(customer_segment, (order_time, line_id)) AS customer_segment,
    sum(revenue) AS total_spent, count(DISTINCT order_id) AS total_orders, sum(quantity)::BIGINT AS total_items,
    min(event_date) AS first_purchase_date, max(event_date) AS last_purchase_date,
    count(DISTINCT product_id) AS unique_products_bought, count(DISTINCT category) AS unique_categories,
    count(DISTINCT store_id) AS stores_visited
  FROM c GROUP BY customer_id
), reg AS (
  SELECT customer_id, region FROM (SELECT customer_id, region, count(*) AS n FROM c GROUP BY 1, 2)
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY n DESC, region ASC NULLS LAST) = 1
), pay AS (
  SELECT customer_id, payment_method FROM (
    SELECT customer_id, payment_method, count(DISTINCT order_id) AS n FROM c WHERE payment_method IS NOT NULL GROUP BY 1, 2)
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY n DESC, payment_method) = 1
), q AS (
  SELECT quantile_cont(total_spent, 0.25) AS q1, quantile_cont(total_spent, 0.5) AS q2,
    quantile_cont(total_spent, 0.75) AS q3 FROM base
), cust AS (
  SELECT b.customer_id, b.customer_segment, r.region, b.total_spent, b.total_orders,
    b.total_spent / b.total_orders AS avg_order_value, b.total_items, b.first_purchase_date, b.last_purchase_date,
    b.unique_products_bought, b.unique_categories, b.stores_visited, p.payment_method AS preferred_payment,
    CAST(b.last_purchase_date - b.first_purchase_date AS INTEGER) AS tenure_days,
    b.total_orders / (CAST(b.last_purchase_date - b.first_purchase_date AS INTEGER) + 1) AS purchase_frequency,
    CASE WHEN b.total_spent >= q.q3 THEN 'Platinum' WHEN b.total_spent >= q.q2 THEN 'Gold'
         WHEN b.total_spent >= q.q1 THEN 'Silver' ELSE 'Bronze' END AS clv_tier,
    dense_rank() OVER (ORDER BY b.total_spent DESC) AS revenue_rank,
    dense_rank() OVER (PARTITION BY r.region ORDER BY b.total_spent DESC) AS region_revenue_rank
  FROM base b LEFT JOIN reg r USING (customer_id) LEFT JOIN pay p USING (customer_id), q
)"""

GOLD_CUSTOMERS_SQL = "WITH " + GOLD_CUSTOMERS_CTE + "\nSELECT * FROM cust"

GOLD_SIMILARITY_SQL = "WITH " + ORDER_LINES_SQL + """
SELECT category, floor(similarity * 10) / 10 AS similarity_bin, count(*) AS txn_count, avg(revenue) AS avg_amount,
  count(*) FILTER (WHERE viral_prob >= 0.5) AS viral_count
FROM lines WHERE similarity IS NOT NULL GROUP BY 1, 2"""

GOLD_ACCESS_MONTHLY_SQL = """
WITH g AS (SELECT *, CASE WHEN lower(trim(status)) = 'active' THEN 'Active' WHEN lower(trim(status)) = 'pending'
  THEN 'Pending' WHEN lower(trim(status)) = 'revoked' THEN 'Revoked' ELSE trim(status) END AS st FROM access_grants)
SELECT date_trunc('month', granted_date)::DATE AS month_date, role, department, st AS status,
  count(DISTINCT user_email) AS user_count, count(*) AS new_grants, count(*) FILTER (WHERE st = 'Revoked') AS revoked_count
FROM g GROUP BY 1, 2, 3, 4"""

CORE_KPIS_SQL = "WITH " + GOLD_HOURLY_CTE + """,
k AS (SELECT region, category, sum(total_revenue) AS revenue_total, sum(order_count) AS order_total,
  sum(total_quantity)::BIGINT AS units_sold, sum(unique_customers) AS active_customers,
  sum(total_discount_amount) AS total_discounts FROM hourly GROUP BY 1, 2),
d AS (SELECT region, category, count(DISTINCT customer_id) AS distinct_customers FROM lines GROUP BY 1, 2)
SELECT k.region, k.category, revenue_total, order_total,
  CASE WHEN order_total = 0 THEN 0.0 ELSE revenue_total / order_total END AS average_order_value, units_sold,
  active_customers, coalesce(distinct_customers, 0) AS distinct_customers, total_discounts,
  CASE WHEN active_customers = 0 THEN 0.0 ELSE revenue_total / active_customers END AS revenue_per_customer
FROM k LEFT JOIN d ON k.region IS NOT DISTINCT FROM d.region AND k.category = d.category"""

HOLIDAY_UPLIFT_SQL = "WITH " + GOLD_HOURLY_CTE + """
SELECT region, coalesce(sum(total_revenue) FILTER (WHERE is_holiday = 1), 0.0) AS revenue_holiday,
  coalesce(sum(total_revenue) FILTER (WHERE is_holiday = 0), 0.0) AS revenue_non_holiday,
  CASE WHEN coalesce(sum(total_revenue) FILTER (WHERE is_holiday = 0), 0) = 0 THEN NULL ELSE
    (coalesce(sum(total_revenue) FILTER (WHERE is_holiday = 1), 0) - sum(total_revenue) FILTER (WHERE is_holiday = 0))
    / sum(total_revenue) FILTER (WHERE is_holiday = 0) END AS holiday_uplift,
  avg(avg_discount) AS avg_discount_rate
FROM hourly GROUP BY region"""

PRODUCT_SHARE_SQL = "WITH " + GOLD_PRODUCTS_CTE + """
SELECT product_id, category, total_revenue AS product_revenue,
  coalesce(total_revenue / nullif(sum(total_revenue) OVER (), 0), 0.0) AS revenue_share,
  coalesce(total_revenue / nullif(sum(total_revenue) OVER (PARTITION BY category), 0), 0.0) AS category_share,
  viral_rate, unique_buyers
FROM gprod"""

SIMILARITY_MEASURES_SQL = "WITH " + ORDER_LINES_SQL + """,
b AS (SELECT category, floor(similarity * 10) / 10 AS similarity_bin, count(*) AS txn_count, avg(revenue) AS avg_amount,
  count(*) FILTER (WHERE viral_prob >= 0.5) AS viral_count FROM lines WHERE similarity IS NOT NULL GROUP BY 1, 2)
SELECT category, sum(txn_count) AS txn_count, sum(avg_amount * txn_count) / sum(txn_count) AS avg_amount,
  sum(viral_count) / sum(txn_count) AS viral_share, sum(txn_count) / sum(sum(txn_count)) OVER () AS share_of_all
FROM b GROUP BY category"""

TOP_CUSTOMERS_SQL = "WITH " + GOLD_CUSTOMERS_CTE + """
SELECT customer_id, total_spent, spend_rank FROM (
  SELECT customer_id, total_spent, rank() OVER (ORDER BY total_spent DESC) AS spend_rank FROM cust)
WHERE spend_rank <= 5"""

TOP_PERCENTILE_CUSTOMERS_SQL = "WITH " + GOLD_CUSTOMERS_CTE + """,
o AS (SELECT total_spent, row_number() OVER (ORDER BY total_spent) AS pos FROM cust),
h AS (SELECT count(*) AS n, 0.95 * (count(*) + 1) AS h FROM cust),
t AS (SELECT CASE WHEN h >= 1 AND h <= n THEN
    (SELECT total_spent FROM o WHERE pos = floor(h)) +
    (h - floor(h)) * coalesce((SELECT total_spent FROM o WHERE pos = floor(h) + 1) - (SELECT total_spent FROM o WHERE pos = floor(h)), 0)
  END AS threshold FROM h)
SELECT customer_id, total_spent, threshold, coalesce(total_spent >= threshold, false) AS is_top FROM cust, t"""

CUSTOMER_RANK_SQL = "WITH " + GOLD_CUSTOMERS_CTE + """
SELECT customer_id, total_spent, dense_rank() OVER (ORDER BY total_spent DESC) AS dense_rank FROM cust"""

ACCESS_MEASURES_SQL = """
SELECT department, count(*) AS all_grants, count(*) FILTER (WHERE lower(trim(status)) = 'active') AS active,
  count(*) FILTER (WHERE lower(trim(status)) = 'pending') AS pending,
  count(*) FILTER (WHERE lower(trim(status)) = 'revoked') AS revoked,
  count(*) FILTER (WHERE lower(trim(status)) = 'active') / count(*) AS active_rate,
  count(*) FILTER (WHERE lower(trim(status)) = 'revoked') / count(*) AS revoked_rate,
  count(DISTINCT user_email) AS distinct_users, count(DISTINCT (resource_type, resource_name)) AS distinct_resources
FROM access_grants GROUP BY department"""

ACCESS_GROWTH_SQL = """
WITH m AS (SELECT date_trunc('month', granted_date)::DATE AS month_date, count(DISTINCT user_email) AS users,
  count(*) AS grants, count(*) FILTER (WHERE lower(trim(status)) = 'revoked') AS revocations
  FROM access_grants GROUP BY 1)
SELECT a.month_date, a.users, a.grants, a.revocations, coalesce(b.users, 0) AS prev_users,
  CASE WHEN coalesce(b.users, 0) = 0 THEN NULL ELSE (a.users - b.users) / b.users END AS user_growth
FROM m a LEFT JOIN m b ON b.month_date = a.month_date - INTERVAL 1 MONTH"""

ROLLING_REVENUE_SQL = "WITH " + ORDER_LINES_SQL + """,
d AS (SELECT store_id, event_date AS sale_date, sum(revenue) AS day_revenue FROM lines GROUP BY 1, 2)
SELECT store_id, sale_date, day_revenue,
  sum(day_revenue) OVER (PARTITION BY store_id ORDER BY sale_date RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW) AS revenue_7d,
  sum(day_revenue) OVER (PARTITION BY store_id ORDER BY sale_date RANGE BETWEEN INTERVAL 29 DAY PRECEDING AND CURRENT ROW) AS revenue_30d
FROM d"""

PERIOD_TO_DATE_SQL = "WITH " + ORDER_LINES_SQL + """,
d AS (SELECT store_id, event_date AS sale_date, sum(revenue) AS day_revenue FROM lines GROUP BY 1, 2)
SELECT store_id, sale_date, day_revenue,
  sum(day_revenue) OVER (PARTITION BY store_id, date_trunc('month', sale_date) ORDER BY sale_date) AS mtd_revenue,
  sum(day_revenue) OVER (PARTITION BY store_id, year(sale_date) ORDER BY sale_date) AS ytd_revenue
FROM d"""

MONTH_OVER_MONTH_SQL = "WITH " + ORDER_LINES_SQL + """,
d AS (SELECT store_id, event_date AS sale_date, sum(revenue) AS day_revenue FROM lines GROUP BY 1, 2),
c AS (SELECT a.store_id, a.sale_date,
  (SELECT sum(day_revenue) FROM d b WHERE b.store_id = a.store_id AND b.sale_date >= date_trunc('month', a.sale_date)
     AND b.sale_date <= a.sale_date) AS mtd_revenue,
  coalesce((SELECT sum(day_revenue) FROM d b WHERE b.store_id = a.store_id
     AND b.sale_date >= date_trunc('month', a.sale_date - INTERVAL 1 MONTH)
     AND b.sale_date <= CAST(a.sale_date - INTERVAL 1 MONTH AS DATE)), 0.0) AS prev_mtd_revenue
  FROM d a)
SELECT store_id, sale_date, mtd_revenue, prev_mtd_revenue,
  CASE WHEN prev_mtd_revenue = 0 THEN NULL ELSE (mtd_revenue - prev_mtd_revenue) / prev_mtd_revenue END AS mom_growth
FROM c"""

CALENDAR_DIMENSION_SQL = """
WITH s AS (SELECT CAST(min(order_time) AS DATE) AS a, CAST(max(order_time) AS DATE) AS b FROM pos_orders),
d AS (SELECT CAST(unnest(generate_series(a, b, INTERVAL 1 DAY)) AS DATE) AS date FROM s)
SELECT date, year(date) AS year, month(date) AS month, strftime(date, '%B') AS month_name,
  'Q' || quarter(date) AS quarter, strftime(date, '%A') AS week_day, isodow(date) AS week_day_num,
  isodow(date) IN (6, 7) AS is_weekend, strftime(date, '%Y-%m') AS year_month
FROM d"""

PURCHASE_SESSIONS_SQL = """
WITH l AS (SELECT * FROM pos_orders WHERE customer_id IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY line_id) = 1),
g AS (SELECT *, CASE WHEN lag(order_time) OVER (PARTITION BY customer_id ORDER BY order_time, line_id) IS NULL
  OR order_time - lag(order_time) OVER (PARTITION BY customer_id ORDER BY order_time, line_id) > INTERVAL 30 MINUTE
  THEN 1 ELSE 0 END AS is_start FROM l),
s AS (SELECT *, sum(is_start) OVER (PARTITION BY customer_id ORDER BY order_time, line_id
  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM g)
SELECT customer_id, min(order_time) AS session_start, max(order_time) AS session_end,
  count(DISTINCT order_id) AS orders, count(*) AS lines,
  sum(quantity * unit_price * (1 - coalesce(discount, 0))) AS revenue, count(DISTINCT store_id) AS stores
FROM s GROUP BY customer_id, sid"""

ROW_LEVEL_SECURITY_SQL = "WITH " + GOLD_HOURLY_CTE + """,
act AS (SELECT * FROM access_grants WHERE lower(trim(status)) = 'active'),
adm AS (SELECT DISTINCT user_email FROM act WHERE role = 'Admin'),
mgr AS (SELECT DISTINCT user_email, region FROM act WHERE role = 'RegionManager' AND region IS NOT NULL
        AND user_email NOT IN (SELECT user_email FROM adm)),
r AS (SELECT region, count(*) AS visible_rows, sum(total_revenue) AS visible_revenue FROM hourly GROUP BY region)
SELECT a.user_email, r.region, r.visible_rows, r.visible_revenue FROM adm a, r
UNION ALL
SELECT m.user_email, r.region, r.visible_rows, r.visible_revenue FROM mgr m JOIN r ON r.region = m.region"""

VISIBLE_TOTALS_SQL = with_tx("""
, act AS (SELECT * FROM access_grants WHERE lower(trim(status)) = 'active'),
u AS (SELECT DISTINCT user_email FROM act),
items AS (SELECT DISTINCT user_email, upper(trim(s)) AS store_id
  FROM (SELECT user_email, unnest(string_split(coalesce(allowed_store_ids, ''), ',')) AS s FROM act)
  WHERE upper(trim(s)) <> ''),
ps AS (SELECT store_id, count(*) AS n, sum(revenue) AS r FROM tx GROUP BY 1),
j AS (SELECT i.user_email, count(*) AS allowed_stores, coalesce(sum(ps.n), 0) AS visible_tx,
  coalesce(sum(ps.r), 0.0) AS visible_revenue FROM items i LEFT JOIN ps ON ps.store_id = i.store_id GROUP BY 1)
SELECT u.user_email, coalesce(allowed_stores, 0) AS allowed_stores, coalesce(visible_tx, 0) AS visible_tx,
  coalesce(visible_revenue, 0.0) AS visible_revenue FROM u LEFT JOIN j USING (user_email)""")

ALERT_KPI_SQL = f"""
SELECT type AS alert_type, count(*) AS alert_count, round(coalesce(avg(value), 0), 4)::DECIMAL(18,4) AS avg_alert_value,
  min(alert_time) AS first_alert_time, max(alert_time) AS last_alert_time
FROM alert_log WHERE alert_time >= {AS_OF} - INTERVAL 24 HOUR GROUP BY type"""

ALERT_MEASURES_SQL = """
SELECT store_id, count(*) AS alert_count, avg(value) AS avg_value, count(*) FILTER (WHERE value > 1000) AS high_value_count,
  count(*) FILTER (WHERE CAST(alert_time AS DATE) = (SELECT CAST(max(alert_time) AS DATE) FROM alert_log)) AS latest_day_count
FROM alert_log GROUP BY store_id"""

ALERT_SUMMARY_SQL = """
SELECT CAST(alert_time AS DATE) AS alert_date, hour(alert_time) AS alert_hour, store_id, type AS alert_type,
  CASE WHEN value > 50 THEN 'high' WHEN value > 20 THEN 'medium' ELSE 'low' END AS severity,
  count(*) AS alert_count, avg(value) AS avg_alert_value, max(value) AS max_alert_value
FROM alert_log GROUP BY 1, 2, 3, 4, 5"""

ALERT_VALUE_BANDS_SQL = """
SELECT count(*) FILTER (WHERE value > 1000) AS high_1000, count(*) FILTER (WHERE value > 500) AS high_500,
  count(*) FILTER (WHERE value > 100) AS high_100, count(*) AS total, CAST(trunc(max(value)) AS INTEGER) AS max_val,
  CAST(trunc(avg(value)) AS INTEGER) AS avg_val
FROM alert_log"""

ALERTS_BY_REGION_SQL = """
SELECT CAST(a.alert_time AS DATE) AS alert_date, a.store_id, s.region, s.city, a.type AS alert_type,
  CASE WHEN value > 1000 THEN 'high' WHEN value > 100 THEN 'medium' ELSE 'low' END AS severity,
  count(*) AS alert_count, avg(value) AS avg_value, max(value) AS max_value,
  count(*) FILTER (WHERE value > 1000) AS high_value_count
FROM alert_log a JOIN stores s ON s.store_id = a.store_id GROUP BY 1, 2, 3, 4, 5, 6"""

ALERT_SEVERITY_SQL = """
SELECT alert_id, alert_time, store_id, type, value,
  CASE WHEN value > 1000 THEN 'high' WHEN value > 100 THEN 'medium' ELSE 'low' END AS severity,
  CASE WHEN value > 1000 THEN 1 ELSE 0 END AS is_high_value
FROM alert_log"""

LOCALIZE_TIMES_SQL = """
SELECT 'alert' AS source, alert_id AS id, strftime(alert_time, '%Y-%m-%d %H:%M:%S') AS utc_text,
  strftime(alert_time + INTERVAL 7 HOUR, '%Y-%m-%d %H:%M:%S') AS local_text FROM alert_log
UNION ALL
SELECT 'audit', audit_id, strftime(access_time, '%Y-%m-%d %H:%M:%S'),
  strftime(access_time + INTERVAL 7 HOUR, '%Y-%m-%d %H:%M:%S') FROM access_log"""

LATEST_OPS_EVENTS_SQL = """
SELECT * FROM (SELECT 'monitoring' AS kind, row_number() OVER (ORDER BY event_time DESC, log_id DESC) AS rank_no,
  log_id AS id, event_time, event_type AS label FROM monitor_log) WHERE rank_no <= 50
UNION ALL
SELECT * FROM (SELECT 'audit' AS kind, row_number() OVER (ORDER BY access_time DESC, audit_id DESC) AS rank_no,
  audit_id AS id, access_time AS event_time, action AS label FROM access_log) WHERE rank_no <= 20"""

DENIED_ACCESS_SQL = """
SELECT user_email, count(*) AS denied_count, max(access_time) AS last_attempt
FROM access_log WHERE result = 'DENIED' GROUP BY user_email"""

MONITORING_SUMMARY_SQL = f"""
SELECT event_type, count(*) AS event_count, avg(mae_value) AS avg_mae, max(mae_value) AS max_mae,
  max(event_time) AS last_event_time, count(*) FILTER (WHERE retrain_triggered) AS total_retrains
FROM monitor_log WHERE event_time >= {AS_OF} - INTERVAL 7 DAY GROUP BY event_type"""

BASKET_AFFINITY_SQL = """
WITH items AS (SELECT DISTINCT order_id, product_id FROM pos_orders),
sold AS (SELECT product_id, count(*) AS n FROM items GROUP BY product_id),
pairs AS (
  SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS baskets
  FROM items a JOIN items b ON a.order_id = b.order_id AND a.product_id < b.product_id GROUP BY 1, 2
), total AS (SELECT count(DISTINCT order_id) AS n FROM items)
SELECT product_a, product_b, baskets, baskets / t.n AS support, baskets / a.n AS confidence_a_b,
  baskets / b.n AS confidence_b_a, (baskets / t.n) / ((a.n / t.n) * (b.n / t.n)) AS lift
FROM pairs JOIN sold a ON a.product_id = product_a JOIN sold b ON b.product_id = product_b, total t"""

CUSTOMER_RETENTION_SQL = "WITH " + ORDER_LINES_SQL + """,
bought AS (
  SELECT customer_id, CAST(date_trunc('month', event_date) AS DATE) AS month, revenue FROM lines
  WHERE customer_id IS NOT NULL
), joined AS (SELECT customer_id, min(month) AS cohort_month FROM bought GROUP BY customer_id),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM joined GROUP BY cohort_month)
SELECT cohort_month, date_diff('month', cohort_month, month)::INT AS month_offset, any_value(cohort_size) AS cohort_size,
  count(DISTINCT customer_id) AS active_customers, count(DISTINCT customer_id) / any_value(cohort_size) AS retention,
  sum(revenue) AS revenue
FROM bought JOIN joined USING (customer_id) JOIN sizes USING (cohort_month) GROUP BY cohort_month, month"""

# Each line and each hourly row stands once under every choice that covers it.
SALES_OVERVIEW_PAGE_SQL = "WITH " + GOLD_HOURLY_CTE + """,
choices AS (
  SELECT r.region, c.category FROM
    (SELECT DISTINCT region FROM lines WHERE region IS NOT NULL UNION ALL SELECT 'ALL') r,
    (SELECT DISTINCT category FROM lines UNION ALL SELECT 'ALL') c
), line_figures AS (
  SELECT c.region, c.category,
    sum(revenue) FILTER (event_date >= DATE '2026-02-22') AS revenue_total,
    count(DISTINCT order_id) FILTER (event_date >= DATE '2026-02-22') AS distinct_orders,
    count(DISTINCT customer_id) FILTER (event_date >= DATE '2026-02-22') AS distinct_customers,
    coalesce(sum(revenue) FILTER (event_date >= DATE '2026-02-01'), 0) AS revenue_mtd, sum(revenue) AS revenue_ytd
  FROM choices c JOIN lines l ON c.region IN ('ALL', l.region) AND c.category IN ('ALL', l.category)
  WHERE event_date BETWEEN DATE '2026-01-01' AND DATE '2026-02-28' GROUP BY 1, 2
), hour_figures AS (
  SELECT c.region, c.category, sum(order_count)::BIGINT AS order_total, sum(unique_customers)::BIGINT AS active_customers
  FROM choices c JOIN hourly h ON c.region IN ('ALL', h.region) AND c.category IN ('ALL', h.category)
  WHERE event_date BETWEEN DATE '2026-02-22' AND DATE '2026-02-28' GROUP BY 1, 2
)
SELECT region, category, revenue_total, order_total, revenue_total / order_total AS average_order_value,
  active_customers, distinct_orders, distinct_customers, revenue_mtd, revenue_ytd
FROM line_figures JOIN hour_figures USING (region, category)"""


def _relationship_sql(source: str, target: str) -> str:
    (one, key), (many, ref) = source.split("."), target.split(".")
    return (f"SELECT '{source}' AS from_column, '{target}' AS to_column, count(*) AS to_rows, "
            f"count(*) FILTER ({ref} IS NULL) AS null_rows, "
            f"count(*) FILTER ({ref} IS NOT NULL AND {ref} NOT IN (SELECT {key} FROM {one})) AS unmatched_rows FROM {many}")


STAR_MODEL_REFRESH_SQL = f"""
WITH hourly AS ({GOLD_HOURLY_SQL}), products_gold AS ({GOLD_PRODUCTS_SQL}), customers AS ({GOLD_CUSTOMERS_SQL}),
similarity AS ({GOLD_SIMILARITY_SQL}), access_monthly AS ({GOLD_ACCESS_MONTHLY_SQL}),
calendar AS ({CALENDAR_DIMENSION_SQL}), access_rights AS (SELECT * FROM access_grants),
security AS (SELECT * FROM access_grants WHERE lower(trim(status)) = 'active' AND region IS NOT NULL)
""" + "\nUNION ALL ".join(_relationship_sql(*r) for r in (
    ("calendar.date", "hourly.event_date"), ("calendar.date", "customers.last_purchase_date"),
    ("calendar.date", "access_rights.granted_date"), ("calendar.date", "access_monthly.month_date"),
    ("hourly.category", "products.category"), ("hourly.category", "similarity.category"),
    ("security.region", "hourly.region"), ("security.region", "customers.region"),
    ("security.region", "access_rights.region"))).replace("FROM products", "FROM products_gold")
