"""What customers buy together, whether they come back, and the figures of the sales overview page."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storepulse.operators.gold import gold_hourly


def basket_affinity(pos_orders: DataFrame) -> DataFrame:
    """Support, confidence and lift of every pair of products that share an order.

    Repeated lines and quantities don't matter: orders are reduced to their
    distinct products before they are paired.
    """
    items = pos_orders.select("order_id", "product_id").distinct()
    other = items.select("order_id", F.col("product_id").alias("product_b"))
    pairs = (items.withColumnRenamed("product_id", "product_a").join(other, "order_id")
                  .where(F.col("product_a") < F.col("product_b"))
                  .groupBy("product_a", "product_b").agg(F.count("*").alias("baskets")))
    sold = items.groupBy("product_id").agg(F.count("*").alias("n"))
    total = pos_orders.agg(F.countDistinct("order_id").alias("_all"))
    a = sold.select(F.col("product_id").alias("product_a"), F.col("n").alias("_a"))
    b = sold.select(F.col("product_id").alias("product_b"), F.col("n").alias("_b"))
    both, every = F.col("baskets"), F.col("_all")
    return (pairs.join(a, "product_a").join(b, "product_b").crossJoin(F.broadcast(total))
                 .select("product_a", "product_b", "baskets", (both / every).alias("support"),
                         (both / F.col("_a")).alias("confidence_a_b"), (both / F.col("_b")).alias("confidence_b_a"),
                         ((both / every) / ((F.col("_a") / every) * (F.col("_b") / every))).alias("lift")))


def customer_retention(pos_orders: DataFrame) -> DataFrame:
    """Customers and revenue per cohort (month of the first purchase) and months since then.

    Lines are summed per customer and month first, so the cohort is found
    over a customer's months, not over all their lines.
    """
    lines = pos_orders.where(F.col("customer_id").isNotNull()).dropDuplicates(["line_id"])
    revenue = F.col("quantity") * F.col("unit_price") * (1 - F.coalesce("discount", F.lit(0.0)))
    months = (lines.groupBy("customer_id", F.trunc("order_time", "month").alias("month"))
                   .agg(F.sum(revenue).alias("revenue")))
    months = months.withColumn("cohort_month", F.min("month").over(Window.partitionBy("customer_id")))
    offset = ((F.year("month") - F.year("cohort_month")) * 12 + F.month("month") - F.month("cohort_month")).cast("int")
    cohorts = (months.groupBy("cohort_month", offset.alias("month_offset"))
                     .agg(F.count("*").alias("active_customers"), F.sum("revenue").alias("revenue")))
    size = F.max(F.when(F.col("month_offset") == 0, F.col("active_customers"))).over(Window.partitionBy("cohort_month"))
    return cohorts.select("cohort_month", "month_offset", size.alias("cohort_size"), "active_customers",
                          (F.col("active_customers") / size).alias("retention"), "revenue")


def overview_span(start: date, end: date) -> tuple[date, date]:
    """First day and day after the last that :func:`sales_overview` needs: the period and the year to date."""
    return min(start, end.replace(month=1, day=1)), end + timedelta(days=1)


def _per_choice(df: DataFrame, *figures) -> DataFrame:
    """Figures for each region or ``ALL`` by each category or ``ALL``; unknown regions count under ``ALL`` only."""
    chosen = df.cube("region", "category").agg(F.grouping("region").alias("_r"), F.grouping("category").alias("_c"),
                                               *figures)
    return (chosen.where((F.col("_r") == 1) | F.col("region").isNotNull())
                  .withColumn("region", F.when(F.col("_r") == 1, "ALL").otherwise(F.col("region")))
                  .withColumn("category", F.when(F.col("_c") == 1, "ALL").otherwise(F.col("category")))
                  .drop("_r", "_c"))


def sales_overview(lines: DataFrame, start: date, end: date) -> DataFrame:
    """Overview figures from ``start`` to ``end`` (both included) for every region and category choice.

    ``lines`` are order lines covering :func:`overview_span`. Hourly customer
    and order counts are added up for the card totals; the distinct counts
    take each order and customer once over the whole period.
    """
    day = F.col("event_date")
    in_period = day.between(F.lit(start), F.lit(end))
    period = lines.where(in_period)

    def revenue_since(first: date):
        return F.sum(F.when(day.between(F.lit(first), F.lit(end)), F.col("revenue")).otherwise(0.0))

    sums = (lines.groupBy("region", "category")
                 .agg(F.count_if(in_period).alias("n"), revenue_since(start).alias("total"),
                      revenue_since(end.replace(day=1)).alias("mtd"),
                      revenue_since(end.replace(month=1, day=1)).alias("ytd")))
    revenue = _per_choice(sums, F.sum("n").alias("_n"), F.sum("total").alias("revenue_total"),
                          F.sum("mtd").alias("revenue_mtd"), F.sum("ytd").alias("revenue_ytd")).where("_n > 0")
    hourly = _per_choice(gold_hourly(period), F.sum("order_count").alias("order_total"),
                         F.sum("unique_customers").alias("active_customers"))
    reach = _per_choice(period.select("region", "category", "order_id", "customer_id").distinct(),
                        F.countDistinct("order_id").alias("distinct_orders"),
                        F.countDistinct("customer_id").alias("distinct_customers"))
    return (revenue.join(hourly, ["region", "category"]).join(reach, ["region", "category"])
                   .select("region", "category", "revenue_total", "order_total",
                           (F.col("revenue_total") / F.col("order_total")).alias("average_order_value"),
                           "active_customers", "distinct_orders", "distinct_customers", "revenue_mtd", "revenue_ytd"))
