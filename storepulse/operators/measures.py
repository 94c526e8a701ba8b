"""BI measures evaluated over the gold tables and order lines.

Measures are aggregate expressions applied after a slice; ratios fall back
to 0 (or NULL where the card shows a blank) on a zero divisor.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storepulse.functions.numeric import ratio
from storepulse.operators.gold import normalized_status
from storepulse.operators.ranking import dense_rank_desc, values_at_positions
from storepulse.session import shared_dir


def core_kpis(hourly: DataFrame, lines: DataFrame) -> DataFrame:
    """Revenue, orders, order value, units, customers, discounts per region and category.

    ``active_customers`` adds the hourly distinct counts (a customer active in
    two hours counts twice); ``distinct_customers`` is the true distinct count
    over the group's order lines.
    """
    k = (hourly.groupBy("region", "category")
         .agg(F.sum("total_revenue").alias("revenue_total"), F.sum("order_count").alias("order_total"),
              F.sum("total_quantity").cast("bigint").alias("units_sold"),
              F.sum("unique_customers").alias("active_customers"),
              F.sum("total_discount_amount").alias("total_discounts")))
    d = lines.groupBy("region", "category").agg(F.countDistinct("customer_id").alias("distinct_customers"))
    j = k.join(d, [k.region.eqNullSafe(d.region), k.category == d.category], "left").select(k["*"], d.distinct_customers)
    return j.select(
        "region", "category", "revenue_total", "order_total",
        ratio(F.col("revenue_total"), F.col("order_total"), 0.0).alias("average_order_value"), "units_sold",
        "active_customers", F.coalesce("distinct_customers", F.lit(0)).alias("distinct_customers"), "total_discounts",
        ratio(F.col("revenue_total"), F.col("active_customers"), 0.0).alias("revenue_per_customer"))


def holiday_uplift(hourly: DataFrame) -> DataFrame:
    """Holiday against other revenue per region, uplift between the totals, mean discount rate."""
    g = (hourly.groupBy("region")
         .agg(F.coalesce(F.sum(F.when(F.col("is_holiday") == 1, F.col("total_revenue"))), F.lit(0.0)).alias("revenue_holiday"),
              F.coalesce(F.sum(F.when(F.col("is_holiday") == 0, F.col("total_revenue"))), F.lit(0.0)).alias("revenue_non_holiday"),
              F.avg("avg_discount").alias("avg_discount_rate")))
    uplift = ratio(F.col("revenue_holiday") - F.col("revenue_non_holiday"), F.col("revenue_non_holiday"))
    return g.select("region", "revenue_holiday", "revenue_non_holiday", uplift.alias("holiday_uplift"),
                    "avg_discount_rate")


def product_share(products_gold: DataFrame) -> DataFrame:
    """Each product's share of all product revenue and of its category's revenue."""
    total = products_gold.agg(F.sum("total_revenue").alias("_all"))
    cat = products_gold.groupBy("category").agg(F.sum("total_revenue").alias("_cat"))
    j = products_gold.crossJoin(F.broadcast(total)).join(cat, "category")
    return j.select("product_id", "category", F.col("total_revenue").alias("product_revenue"),
                    ratio(F.col("total_revenue"), F.col("_all"), 0.0).alias("revenue_share"),
                    ratio(F.col("total_revenue"), F.col("_cat"), 0.0).alias("category_share"),
                    "viral_rate", "unique_buyers")


def similarity_measures(similarity_gold: DataFrame) -> DataFrame:
    """Per category: transactions, count-weighted mean amount, viral share, share of all binned lines."""
    g = (similarity_gold.groupBy("category")
         .agg(F.sum("txn_count").alias("txn_count"),
              F.sum(F.col("avg_amount") * F.col("txn_count")).alias("_amt"),
              F.sum("viral_count").alias("_viral")))
    total = g.agg(F.sum("txn_count").alias("_all"))
    return g.crossJoin(F.broadcast(total)).select(
        "category", "txn_count", (F.col("_amt") / F.col("txn_count")).alias("avg_amount"),
        (F.col("_viral") / F.col("txn_count")).alias("viral_share"),
        (F.col("txn_count") / F.col("_all")).alias("share_of_all"))


def top_customers(customers: DataFrame, n: int = 5) -> DataFrame:
    """Customers with spend rank <= n (rank with gaps), keeping everyone tied at the cut."""
    shared_dir(customers.sparkSession)
    customers = customers.checkpoint()
    cut = customers.orderBy(F.col("total_spent").desc()).limit(n).agg(F.min("total_spent").alias("_cut"))
    top = customers.crossJoin(F.broadcast(cut)).where(F.col("total_spent") >= F.col("_cut"))
    rank = F.rank().over(Window.orderBy(F.col("total_spent").desc()))
    return top.select("customer_id", "total_spent", rank.alias("spend_rank")).where(F.col("spend_rank") <= n)


def top_percentile_customers(customers: DataFrame, p: float = 0.95) -> DataFrame:
    """Flag spend at or above the exclusive p-th percentile (rank p(n + 1), interpolated)."""
    shared_dir(customers.sparkSession)
    customers = customers.checkpoint()
    n = customers.agg(F.count("*").alias("n"))
    h = n.select("n", (F.lit(p) * (F.col("n") + 1)).alias("h"))
    positions = (h.select(F.explode(F.array(F.floor("h"), F.floor("h") + 1)).alias("pos"))
                   .select(F.col("pos").cast("long").alias("pos")))
    vals = values_at_positions(customers, "total_spent", positions)
    lo = vals.withColumnRenamed("value", "_lo").withColumnRenamed("pos", "_lo_pos")
    hi = vals.withColumnRenamed("value", "_hi").withColumnRenamed("pos", "_hi_pos")
    t = (h.join(lo, F.col("_lo_pos") == F.floor("h"), "left").join(hi, F.col("_hi_pos") == F.floor("h") + 1, "left")
          .select(F.when((F.col("h") >= 1) & (F.col("h") <= F.col("n")),
                         F.col("_lo") + (F.col("h") - F.floor("h")) * F.coalesce(F.col("_hi") - F.col("_lo"), F.lit(0.0)))
                   .alias("threshold")))
    return customers.crossJoin(F.broadcast(t)).select(
        "customer_id", "total_spent", "threshold",
        F.coalesce(F.col("total_spent") >= F.col("threshold"), F.lit(False)).alias("is_top"))


def customer_rank(customers: DataFrame) -> DataFrame:
    """Dense rank of every customer by total spend (1 = highest)."""
    return dense_rank_desc(customers.select("customer_id", "total_spent"), "total_spent", "dense_rank")


def _money_text(x):
    return (F.when(x >= 1e6, F.format_string("%.1fM", F.round(x / 1e6, 1)))
             .when(x >= 1e3, F.format_string("%.1fK", F.round(x / 1e3, 1)))
             .otherwise(F.format_string("%.2f", F.round(x, 2))))


def kpi_labels(kpis: DataFrame, day_growth: DataFrame, target: float = 1_000_000.0) -> DataFrame:
    """Card labels per region: revenue vs target, order-value colour, compact text, trend arrow."""
    r = kpis.groupBy("region").agg(F.sum("revenue_total").alias("rev"), F.sum("order_total").alias("orders"))
    g = day_growth.agg(F.sum("revenue_latest_day").alias("_l"), F.sum("revenue_previous_day").alias("_p"))
    growth = F.when((F.col("_l") != 0) & (F.col("_p") != 0), (F.col("_l") - F.col("_p")) / F.col("_p"))
    g = g.select(growth.alias("_g"))
    aov = ratio(F.col("rev"), F.col("orders"), 0.0)
    arrow = (F.when(F.col("_g") > 0.05, "▲ ").when(F.col("_g") < -0.05, "▼ ").otherwise("► "))
    return r.crossJoin(F.broadcast(g)).select(
        "region", (F.col("rev") / target).alias("revenue_vs_target"),
        F.when(aov >= 200, "#2ECC71").when(aov >= 100, "#F39C12").otherwise("#E74C3C").alias("aov_color"),
        _money_text(F.col("rev")).alias("revenue_text"),
        F.when(F.col("_g").isNotNull(),
               F.concat(arrow, F.format_string("%.1f%%", F.round(F.col("_g") * 100, 1)))).alias("dod_arrow"))


def etl_health_score(hourly: DataFrame, as_of: datetime) -> DataFrame:
    """One-row ETL health card with a 0-100 score and status."""
    as_of_ts = F.lit(as_of).cast("timestamp")
    recent = (F.col("hour_timestamp") >= as_of_ts - F.expr("INTERVAL 30 DAYS")) & (F.col("hour_timestamp") <= as_of_ts)
    g = hourly.agg(
        F.sum("order_count").alias("rows_processed"), F.count("*").alias("aggregate_rows"),
        F.max("hour_timestamp").alias("last_event_time"),
        F.coalesce(F.sum(F.when(recent, F.col("total_revenue"))), F.lit(0.0)).alias("_rev30"),
        F.countDistinct("store_id").alias("active_stores"), F.countDistinct("category").alias("active_categories"))
    fresh = (F.floor(F.unix_seconds(as_of_ts) / 60) - F.floor(F.unix_seconds(F.col("last_event_time")) / 60)).cast("bigint")
    g = g.withColumn("freshness_min", fresh)
    f = F.col("freshness_min")
    points = (F.when(f.isNull(), 0).when(f <= 2, 100).when(f <= 5, 85).when(f <= 10, 65).when(f <= 20, 40)
               .otherwise(15))
    coverage = F.least(F.lit(100), 20 * F.col("active_stores") + 4 * F.col("active_categories"))
    score = F.round(0.65 * points + 0.35 * coverage).cast("int")
    return g.select(
        "rows_processed", "aggregate_rows",
        F.when(F.col("aggregate_rows") > 0, F.col("rows_processed") / F.col("aggregate_rows")).alias("compression_ratio"),
        "last_event_time", "freshness_min", (F.col("_rev30") / 43200).alias("revenue_per_min"),
        (F.col("rows_processed") / 43200).alias("orders_per_min"), "active_stores", "active_categories",
        score.alias("health_score")
    ).withColumn("status", F.when(F.col("health_score") >= 85, "Healthy").when(F.col("health_score") >= 65, "Degraded")
                 .when(F.col("health_score") >= 40, "Warning").otherwise("Critical"))


def access_measures(grants: DataFrame) -> DataFrame:
    """All, active, pending and revoked grants, rates and distinct users / resources per department."""
    st = normalized_status(F.col("status"))
    g = (grants.groupBy("department")
         .agg(F.count("*").alias("all_grants"), F.count_if(st == "Active").alias("active"),
              F.count_if(st == "Pending").alias("pending"), F.count_if(st == "Revoked").alias("revoked"),
              F.countDistinct("user_email").alias("distinct_users"),
              F.countDistinct("resource_type", "resource_name").alias("distinct_resources")))
    return g.select("department", "all_grants", "active", "pending", "revoked",
                    (F.col("active") / F.col("all_grants")).alias("active_rate"),
                    (F.col("revoked") / F.col("all_grants")).alias("revoked_rate"), "distinct_users",
                    "distinct_resources")


def access_growth(grants: DataFrame) -> DataFrame:
    """Users granted per month against the previous calendar month, with grants and revocations."""
    m = (grants.withColumn("month_date", F.trunc("granted_date", "month"))
               .groupBy("month_date")
               .agg(F.countDistinct("user_email").alias("users"), F.count("*").alias("grants"),
                    F.count_if(normalized_status(F.col("status")) == "Revoked").alias("revocations")))
    prev = m.select(F.add_months("month_date", 1).alias("month_date"), F.col("users").alias("prev_users"))
    j = m.join(prev, "month_date", "left").withColumn("prev_users", F.coalesce("prev_users", F.lit(0)).cast("bigint"))
    return j.select("month_date", "users", "grants", "revocations", "prev_users",
                    ratio(F.col("users") - F.col("prev_users"), F.col("prev_users")).alias("user_growth"))


def _daily_store_revenue(lines: DataFrame) -> DataFrame:
    return lines.groupBy("store_id", F.col("event_date").alias("sale_date")).agg(F.sum("revenue").alias("day_revenue"))


def rolling_revenue(lines: DataFrame, spans=(7, 30)) -> DataFrame:
    """Trailing calendar-day revenue sums per store, current day included."""
    d = _daily_store_revenue(lines).withColumn("_day", F.unix_date("sale_date"))
    out = d
    for n in spans:
        w = Window.partitionBy("store_id").orderBy("_day").rangeBetween(1 - n, 0)
        out = out.withColumn(f"revenue_{n}d", F.sum("day_revenue").over(w))
    return out.drop("_day")


def period_to_date(lines: DataFrame) -> DataFrame:
    """Daily revenue with month-to-date and year-to-date running totals per store."""
    d = _daily_store_revenue(lines)
    mtd = Window.partitionBy("store_id", F.trunc("sale_date", "month")).orderBy("sale_date").rowsBetween(
        Window.unboundedPreceding, 0)
    ytd = Window.partitionBy("store_id", F.year("sale_date")).orderBy("sale_date").rowsBetween(
        Window.unboundedPreceding, 0)
    return d.select("store_id", "sale_date", "day_revenue", F.sum("day_revenue").over(mtd).alias("mtd_revenue"),
                    F.sum("day_revenue").over(ytd).alias("ytd_revenue"))


def month_over_month(lines: DataFrame) -> DataFrame:
    """Month-to-date revenue against the same span of the previous month, per store."""
    d = _daily_store_revenue(lines)
    mtd_w = Window.partitionBy("store_id", F.trunc("sale_date", "month")).orderBy("sale_date").rowsBetween(
        Window.unboundedPreceding, 0)
    cur = d.withColumn("mtd_revenue", F.sum("day_revenue").over(mtd_w)).withColumn(
        "_until", F.add_months("sale_date", -1)).withColumn("_month", F.trunc("_until", "month"))
    prev = d.select(F.col("store_id").alias("_s"), F.col("sale_date").alias("_d"),
                    F.col("day_revenue").alias("_r"), F.trunc("sale_date", "month").alias("_m"))
    j = cur.join(prev, (F.col("store_id") == F.col("_s")) & (F.col("_month") == F.col("_m"))
                 & (F.col("_d") <= F.col("_until")), "left")
    g = j.groupBy("store_id", "sale_date", "mtd_revenue").agg(F.coalesce(F.sum("_r"), F.lit(0.0)).alias("prev_mtd_revenue"))
    return g.select("store_id", "sale_date", "mtd_revenue", "prev_mtd_revenue",
                    ratio(F.col("mtd_revenue") - F.col("prev_mtd_revenue"), F.col("prev_mtd_revenue")).alias("mom_growth"))


def calendar_dimension(pos_orders: DataFrame) -> DataFrame:
    """One row per date from the first to the last order date, with calendar attributes."""
    span = pos_orders.agg(F.to_date(F.min("order_time")).alias("a"), F.to_date(F.max("order_time")).alias("b"))
    d = span.select(F.explode(F.sequence("a", "b")).alias("date"))
    return d.select(
        "date", F.year("date").alias("year"), F.month("date").alias("month"),
        F.date_format("date", "MMMM").alias("month_name"), F.concat(F.lit("Q"), F.quarter("date")).alias("quarter"),
        F.date_format("date", "EEEE").alias("week_day"),
        ((F.dayofweek("date") + 5) % 7 + 1).alias("week_day_num"),
        F.dayofweek("date").isin(1, 7).alias("is_weekend"), F.date_format("date", "yyyy-MM").alias("year_month"))


def approx_daily_customers(pos_orders: DataFrame, stores: DataFrame, rsd: float = 0.005) -> DataFrame:
    """Per day and region: exact line count, approximate distinct customers and customer-store pairs."""
    from storepulse.sources.tables import sized_broadcast

    st = sized_broadcast(stores.select("store_id", "region"))
    lines = pos_orders.where(F.col("customer_id").isNotNull()).join(st, "store_id", "left")
    return (lines.groupBy(F.to_date("order_time").alias("sale_date"), "region")
            .agg(F.count("*").alias("lines"), F.approx_count_distinct("customer_id", rsd).alias("customers"),
                 F.approx_count_distinct(F.struct("customer_id", "store_id"), rsd).alias("customer_store_pairs")))


def purchase_sessions(pos_orders: DataFrame, gap_seconds: int = 1800, bucket_seconds: int = 3600) -> DataFrame:
    """Each customer's purchases grouped into sessions split by a quiet gap longer than ``gap_seconds``."""
    from storepulse.operators.sessions import sessionize

    lines = pos_orders.where(F.col("customer_id").isNotNull()).dropDuplicates(["line_id"])
    tagged = sessionize(lines, "customer_id", "order_time", gap_seconds, bucket_seconds)
    rev = F.col("quantity") * F.col("unit_price") * (1 - F.coalesce(F.col("discount"), F.lit(0.0)))
    return (tagged.groupBy("customer_id", "session_start")
            .agg(F.max("order_time").alias("session_end"), F.countDistinct("order_id").alias("orders"),
                 F.count("*").alias("lines"), F.sum(rev).alias("revenue"),
                 F.countDistinct("store_id").alias("stores")))


def store_day_features(pos_orders: DataFrame, stores: DataFrame) -> DataFrame:
    """Daily store rows with store facts, calendar parts, competition months, promo flags and sales lags."""
    from storepulse.sources.tables import sized_broadcast

    lines = pos_orders.dropDuplicates(["line_id"])
    sales = F.col("quantity") * F.col("unit_price") * (1 - F.coalesce(F.col("discount"), F.lit(0.0)))
    days = (lines.groupBy("store_id", F.to_date("order_time").alias("date"))
                 .agg(F.sum(sales).alias("sales"), F.max((F.col("discount") > 0).cast("int")).alias("promo")))
    st = sized_broadcast(stores)
    j = days.join(st, "store_id")
    month_abbr = F.element_at(F.array(*[F.lit(m) for m in (
        "Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sept", "Oct", "Nov", "Dec")]), F.month("date"))
    months = 12 * (F.year("date") - F.col("competition_open_year")) + F.month("date") - F.col("competition_open_month")
    comp = F.when(F.col("competition_open_year").isNotNull() & F.col("competition_open_month").isNotNull(),
                  F.greatest(F.lit(0), months)).otherwise(0)
    promo_months = F.transform(F.split(F.coalesce(F.col("promo_interval"), F.lit("")), ","), lambda x: F.trim(x))
    promo2 = F.when((F.col("promo2") == 1) & F.array_contains(promo_months, month_abbr), 1).otherwise(0)
    w = Window.partitionBy("store_id").orderBy("date")
    out = j.select(
        "store_id", "date", "sales", F.lit(1).alias("open"), F.coalesce("promo", F.lit(0)).alias("promo"),
        "store_type", "assortment", F.coalesce("competition_distance", F.lit(100000.0)).alias("competition_distance"),
        F.year("date").alias("year"), F.month("date").alias("month"), F.dayofmonth("date").alias("day"),
        F.weekofyear("date").alias("week_of_year"), ((F.dayofweek("date") + 5) % 7).alias("day_of_week"),
        comp.cast("int").alias("competition_months"), promo2.alias("promo2_active"))
    for n in (1, 3, 7):
        out = out.withColumn(f"sales_lag_{n}", F.lag("sales", n, 0.0).over(w))
    return out


def row_level_security(hourly: DataFrame, grants: DataFrame) -> DataFrame:
    """Rows and revenue each user may see: admins all regions, region managers their regions."""
    active = grants.where(F.lower(F.trim("status")) == "active")
    by_region = hourly.groupBy("region").agg(F.count("*").alias("visible_rows"),
                                             F.sum("total_revenue").alias("visible_revenue"))
    admins = active.where(F.col("role") == "Admin").select("user_email").distinct()
    managers = (active.where((F.col("role") == "RegionManager") & F.col("region").isNotNull())
                      .select("user_email", "region").distinct()
                      .join(admins, "user_email", "left_anti"))
    admin_rows = admins.crossJoin(F.broadcast(by_region))
    manager_rows = managers.join(F.broadcast(by_region), "region")
    cols = ["user_email", "region", "visible_rows", "visible_revenue"]
    return admin_rows.select(*cols).unionByName(manager_rows.select(*cols))


def visible_totals(grants: DataFrame, tx: DataFrame) -> DataFrame:
    """Per user with an active grant: allowed stores, and transactions and revenue in those stores."""
    active = grants.where(F.lower(F.trim("status")) == "active")
    users = active.select("user_email").distinct()
    items = (active.select("user_email", F.explode(F.split(F.coalesce("allowed_store_ids", F.lit("")), ",")).alias("s"))
                   .select("user_email", F.upper(F.trim("s")).alias("store_id")).where(F.col("store_id") != "")
                   .distinct())
    per_store = tx.groupBy("store_id").agg(F.count("*").alias("_n"), F.sum("revenue").alias("_r"))
    j = items.join(per_store, "store_id", "left").groupBy("user_email").agg(
        F.count("*").alias("allowed_stores"), F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("visible_tx"),
        F.coalesce(F.sum("_r"), F.lit(0.0)).alias("visible_revenue"))
    return users.join(j, "user_email", "left").select(
        "user_email", F.coalesce("allowed_stores", F.lit(0)).cast("bigint").alias("allowed_stores"),
        F.coalesce("visible_tx", F.lit(0)).cast("bigint").alias("visible_tx"),
        F.coalesce("visible_revenue", F.lit(0.0)).alias("visible_revenue"))
