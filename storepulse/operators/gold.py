"""Gold tables of the BI model, built from till order lines.

:func:`order_lines` is the common input: each exported line once, with
gross, discount and net revenue, the store's region and the product's
category. The gold tables aggregate it per hour, product, customer,
similarity bin and (for access rights) per month.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storepulse.functions.numeric import ratio
from storepulse.operators.ranking import dense_rank_desc
from storepulse.operators.selection import exact_quantiles
from storepulse.session import shared_dir
from storepulse.sources.tables import sized_broadcast

HOLIDAYS = (date(2026, 2, 16), date(2026, 2, 17), date(2026, 2, 18), date(2026, 2, 19))


def order_lines(pos_orders: DataFrame, stores: DataFrame, products: DataFrame) -> DataFrame:
    """Order lines once per ``line_id`` with revenue, region (NULL if unknown) and category (``Other``)."""
    lines = pos_orders.dropDuplicates(["line_id"])
    gross = F.col("quantity") * F.col("unit_price")
    disc = gross * F.coalesce(F.col("discount"), F.lit(0.0))
    st = sized_broadcast(stores.select("store_id", "region"))
    pr = sized_broadcast(products.select("product_id", F.col("category").alias("_cat"),
                                         F.col("product_name").alias("_name")))
    return (lines.withColumn("gross", gross).withColumn("discount_amount", disc)
                 .withColumn("revenue", gross - disc)
                 .join(st, "store_id", "left").join(pr, "product_id", "left")
                 .withColumn("category", F.coalesce("_cat", F.lit("Other")))
                 .withColumn("event_date", F.to_date("order_time"))
                 .withColumn("event_hour", F.hour("order_time")))


def gold_hourly(lines: DataFrame, holidays: Sequence[date] = HOLIDAYS) -> DataFrame:
    """Hour × store × region × category totals, reach, discounts and holiday flag."""
    g = (lines.groupBy("event_date", "event_hour", "store_id", "region", "category")
         .agg(F.sum("revenue").alias("total_revenue"), F.countDistinct("order_id").alias("order_count"),
              F.sum("quantity").cast("bigint").alias("total_quantity"),
              F.countDistinct("product_id").alias("unique_products"),
              F.countDistinct("customer_id").alias("unique_customers"),
              F.avg("discount").alias("avg_discount"), F.sum("discount_amount").alias("total_discount_amount")))
    return g.select(
        "event_date", "event_hour", "store_id", "region", "category", "total_revenue", "order_count",
        (F.col("total_revenue") / F.col("order_count")).alias("avg_order_value"), "total_quantity",
        "unique_products", "unique_customers",
        F.when(F.col("event_date").isin(*[F.lit(h) for h in holidays]), 1).otherwise(0).alias("is_holiday"),
        "avg_discount", "total_discount_amount",
        (F.col("event_date").cast("timestamp") + F.make_dt_interval(hours=F.col("event_hour"))).alias("hour_timestamp"),
        ratio(F.col("total_revenue"), F.col("unique_customers"), 0.0).alias("revenue_per_customer"))


def gold_products(lines: DataFrame) -> DataFrame:
    """Lifetime totals, buyers, reach, rank in category, activity and viral scores per product sold."""
    viral = F.col("viral_prob")
    g = (lines.groupBy("product_id")
         .agg(F.first("_name", ignorenulls=True).alias("product_name"), F.first("category").alias("category"),
              F.sum("revenue").alias("total_revenue"), F.countDistinct("order_id").alias("total_orders"),
              F.sum("quantity").cast("bigint").alias("total_quantity"), F.avg("unit_price").alias("avg_price"),
              F.countDistinct("customer_id").alias("unique_buyers"), F.countDistinct("store_id").alias("stores_sold"),
              F.min("event_date").alias("first_sale_date"), F.max("event_date").alias("last_sale_date"),
              F.countDistinct("event_date").alias("days_active"),
              F.avg(F.when(viral.isNotNull(), (viral >= 0.5).cast("double"))).alias("viral_rate"),
              F.avg(viral).alias("avg_viral_prob")))
    rank = F.dense_rank().over(Window.partitionBy("category").orderBy(F.col("total_revenue").desc()))
    return g.select(
        "product_id", "product_name", "category", "total_revenue", "total_orders", "total_quantity", "avg_price",
        (F.col("total_revenue") / F.col("total_orders")).alias("avg_order_value"), "unique_buyers", "stores_sold",
        "first_sale_date", "last_sale_date", rank.alias("category_rank"), "days_active",
        (F.col("total_orders") / F.col("days_active")).alias("orders_per_day"), "viral_rate", "avg_viral_prob")


def _most_frequent(counts: DataFrame, key: str, value: str, weight: str, out: str) -> DataFrame:
    """Per ``key`` the ``value`` with the largest ``weight``; ties go to the smallest value, NULLs last."""
    w = Window.partitionBy(key).orderBy(F.col(weight).desc(), F.col(value).asc_nulls_last())
    return (counts.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1)
                  .select(key, F.col(value).alias(out)))


def gold_customers(lines: DataFrame) -> DataFrame:
    """Spend, orders, tenure, frequency, preferred payment, value tier and revenue ranks per customer."""
    c = lines.where(F.col("customer_id").isNotNull())
    g = (c.groupBy("customer_id")
         .agg(F.max_by("customer_segment", F.struct("order_time", "line_id")).alias("customer_segment"),
              F.sum("revenue").alias("total_spent"), F.countDistinct("order_id").alias("total_orders"),
              F.sum("quantity").cast("bigint").alias("total_items"),
              F.min("event_date").alias("first_purchase_date"), F.max("event_date").alias("last_purchase_date"),
              F.countDistinct("product_id").alias("unique_products_bought"),
              F.countDistinct("category").alias("unique_categories"),
              F.countDistinct("store_id").alias("stores_visited")))
    region_counts = c.groupBy("customer_id", "region").agg(F.count("*").alias("_n"))
    region = _most_frequent(region_counts, "customer_id", "region", "_n", "region")
    pay_counts = (c.where(F.col("payment_method").isNotNull())
                   .groupBy("customer_id", "payment_method").agg(F.countDistinct("order_id").alias("_n")))
    payment = _most_frequent(pay_counts, "customer_id", "payment_method", "_n", "preferred_payment")
    g = g.join(region, "customer_id", "left").join(payment, "customer_id", "left")
    tenure = F.datediff("last_purchase_date", "first_purchase_date")
    g = (g.withColumn("avg_order_value", F.col("total_spent") / F.col("total_orders"))
          .withColumn("tenure_days", tenure.cast("int"))
          .withColumn("purchase_frequency", F.col("total_orders") / (F.col("tenure_days") + 1)))
    shared_dir(g.sparkSession)
    g = g.checkpoint()
    q = exact_quantiles(g, "total_spent", [0.25, 0.5, 0.75])
    tier = (F.when(F.col("total_spent") >= F.col("q_2"), "Platinum").when(F.col("total_spent") >= F.col("q_1"), "Gold")
             .when(F.col("total_spent") >= F.col("q_0"), "Silver").otherwise("Bronze"))
    g = g.crossJoin(F.broadcast(q)).withColumn("clv_tier", tier).drop("q_0", "q_1", "q_2")
    g = dense_rank_desc(g, "total_spent", "revenue_rank")
    g = dense_rank_desc(g, "total_spent", "region_revenue_rank", groups=["region"])
    return g.select(
        "customer_id", "customer_segment", "region", "total_spent", "total_orders", "avg_order_value", "total_items",
        "first_purchase_date", "last_purchase_date", "unique_products_bought", "unique_categories", "stores_visited",
        "preferred_payment", "tenure_days", "purchase_frequency", "clv_tier", "revenue_rank", "region_revenue_rank")


def customer_spend(lines: DataFrame) -> DataFrame:
    """Total spend per customer (``customer_id``, ``total_spent``), as in :func:`gold_customers`."""
    return (lines.where(F.col("customer_id").isNotNull()).groupBy("customer_id")
                 .agg(F.sum("revenue").alias("total_spent")))


def gold_similarity(lines: DataFrame) -> DataFrame:
    """Lines binned by a supplied similarity score (0.1 wide) per category."""
    s = lines.where(F.col("similarity").isNotNull())
    return (s.groupBy("category", (F.floor(F.col("similarity") * 10) / 10).alias("similarity_bin"))
             .agg(F.count("*").alias("txn_count"), F.avg("revenue").alias("avg_amount"),
                  F.count_if(F.col("viral_prob") >= 0.5).alias("viral_count")))


def normalized_status(status) -> "F.Column":
    """Access status trimmed and matched case-insensitively to Active / Pending / Revoked."""
    t = F.trim(status)
    lo = F.lower(t)
    return (F.when(lo == "active", "Active").when(lo == "pending", "Pending").when(lo == "revoked", "Revoked")
             .otherwise(t))


def gold_access_monthly(grants: DataFrame) -> DataFrame:
    """Users, new grants and revocations per month, role, department and status."""
    g = grants.withColumn("status", normalized_status(F.col("status"))).withColumn(
        "month_date", F.trunc("granted_date", "month"))
    return (g.groupBy("month_date", "role", "department", "status")
             .agg(F.countDistinct("user_email").alias("user_count"), F.count("*").alias("new_grants"),
                  F.count_if(F.col("status") == "Revoked").alias("revoked_count")))


def active_region_grants(grants: DataFrame) -> DataFrame:
    """Active grants that name a region: the rows that row-level security works from."""
    return grants.where((F.lower(F.trim("status")) == "active") & F.col("region").isNotNull())


#: Relationships of the BI model, from the side that holds each key to the side that refers to it.
RELATIONSHIPS = (
    ("calendar.date", "hourly.event_date"),
    ("calendar.date", "customers.last_purchase_date"),
    ("calendar.date", "access_rights.granted_date"),
    ("calendar.date", "access_monthly.month_date"),
    ("hourly.category", "products.category"),
    ("hourly.category", "similarity.category"),
    ("security.region", "hourly.region"),
    ("security.region", "customers.region"),
    ("security.region", "access_rights.region"),
)


def check_relationships(model: dict[str, DataFrame], relationships=RELATIONSHIPS) -> DataFrame:
    """Rows, rows without a key and rows whose key finds no partner, per relationship.

    The referring side is counted per key before the join, so a frequent key
    is one row there.
    """
    checks = []
    for source, target in relationships:
        (one, key), (many, ref) = source.split("."), target.split(".")
        known = model[one].select(F.col(key).alias("_key")).distinct().withColumn("_known", F.lit(True))
        used = model[many].groupBy(F.col(ref).alias("_key")).agg(F.count("*").alias("n"))

        def rows(condition):
            return F.coalesce(F.sum(F.when(condition, F.col("n"))), F.lit(0)).cast("bigint")

        checks.append(used.join(known, "_key", "left").agg(
            rows(F.lit(True)).alias("to_rows"), rows(F.col("_key").isNull()).alias("null_rows"),
            rows(F.col("_key").isNotNull() & F.col("_known").isNull()).alias("unmatched_rows"))
            .select(F.lit(source).alias("from_column"), F.lit(target).alias("to_column"), "*"))
    out = checks[0]
    for c in checks[1:]:
        out = out.unionByName(c)
    return out
