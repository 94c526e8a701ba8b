"""Weather and stock feeds: cleaning, the as-of weather join and the sales correlation windows.

Joins of sales to feed readings use time-bucket equi-keys (plus the store
for weather) and a residual range test, so a busy store or a dense feed is
spread over buckets; no join compares all pairs of a key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storepulse.functions.times import parse_instant
from storepulse.operators.ingest import keep_condition, parse_sales

# House weather labels for the raw provider labels (trimmed, case ignored); anything else is "unknown".
WEATHER_LABELS = {
    "clear": "sunny",
    "clouds": "cloudy",
    "rain": "rainy", "drizzle": "rainy",
    "thunderstorm": "stormy",
    "mist": "foggy", "fog": "foggy", "haze": "foggy", "smoke": "foggy",
}


def normalize_weather(raw) -> "F.Column":
    """House weather label of a raw provider label."""
    mapping = F.create_map(*[F.lit(x) for kv in WEATHER_LABELS.items() for x in kv])
    return F.coalesce(F.try_element_at(mapping, F.lower(F.trim(raw))), F.lit("unknown"))


def clean_weather(readings: DataFrame, keep_all: bool = False) -> DataFrame:
    """Readings once per reading id with a parseable time and the house weather label.

    With ``keep_all`` no row is left out, and ``_keep`` tells which have a time.
    """
    r = readings if keep_all else readings.dropDuplicates(["reading_id"])
    r = r.withColumn("reading_time", parse_instant(F.col("event_ts"))).select(
        "reading_id", "reading_time", "store_id", "temperature", "humidity_pct", F.col("weather").alias("weather_raw"),
        normalize_weather(F.col("weather")).alias("weather_norm"))
    timed = F.col("reading_time").isNotNull()
    return r.withColumn("_keep", timed) if keep_all else r.where(timed)


def clean_stock(ticks: DataFrame) -> DataFrame:
    """Ticks with a parseable time and a price (symbol case and negative prices kept)."""
    t = ticks.withColumn("tick_time", parse_instant(F.col("event_ts")))
    return t.where(F.col("tick_time").isNotNull() & F.col("price").isNotNull()).select(
        "tick_id", "tick_time", F.col("symbol").alias("stock_symbol"), F.col("price").alias("stock_price"))


def weather_as_of(tx: DataFrame, readings: DataFrame, stale_seconds: int = 600, default_temperature: float = 30.0,
                  bucket_seconds: int = 86_400) -> DataFrame:
    """Each sale with the latest reading of its store at sale time (ties: greater reading id).

    Sales and readings are merged per (store, day bucket) and the last
    reading is carried forward inside the bucket; a sale before its bucket's
    first reading takes the last reading of earlier buckets, found from one
    summary row per (store, bucket).
    """
    b_us = bucket_seconds * 1_000_000
    sales = tx.select("seq_no", "store_id", "event_time", F.unix_micros("event_time").alias("_t"),
                      F.lit(1).alias("_kind"), F.lit(None).cast("long").alias("_rid"),
                      F.lit(None).cast("struct<reading_id:bigint,reading_time:timestamp,temperature:double,weather:string>").alias("_r"))
    rd = readings.select(F.lit(None).cast("long").alias("seq_no"), "store_id",
                         F.lit(None).cast("timestamp").alias("event_time"), F.unix_micros("reading_time").alias("_t"),
                         F.lit(0).alias("_kind"), F.col("reading_id").alias("_rid"),
                         F.struct("reading_id", "reading_time", "temperature", F.col("weather_norm").alias("weather")).alias("_r"))
    u = sales.unionByName(rd).withColumn("_b", F.floor(F.col("_t") / b_us))
    w = (Window.partitionBy("store_id", "_b").orderBy("_t", "_kind", "_rid")
         .rowsBetween(Window.unboundedPreceding, 0))
    u = u.withColumn("_in", F.last("_r", ignorenulls=True).over(w))
    last_per_bucket = (rd.withColumn("_b", F.floor(F.col("_t") / b_us)).groupBy("store_id", "_b")
                         .agg(F.max_by("_r", F.struct("_t", "_rid")).alias("_last")))
    sale_buckets = u.where(F.col("_kind") == 1).select("store_id", "_b").distinct().withColumn("_last", F.lit(None).cast(
        last_per_bucket.schema["_last"].dataType))
    carry_w = Window.partitionBy("store_id").orderBy("_b", F.col("_is_sale").desc()).rowsBetween(
        Window.unboundedPreceding, -1)
    carry = (last_per_bucket.withColumn("_is_sale", F.lit(0))
             .unionByName(sale_buckets.withColumn("_is_sale", F.lit(1)))
             .withColumn("_carry", F.last("_last", ignorenulls=True).over(carry_w))
             .where(F.col("_is_sale") == 1).select("store_id", "_b", "_carry"))
    s = u.where(F.col("_kind") == 1).join(carry, ["store_id", "_b"], "left")
    r = F.coalesce(F.col("_in"), F.col("_carry"))
    age = F.floor((F.col("_t") - F.unix_micros(r["reading_time"])) / 1_000_000).cast("bigint")
    return s.select(
        "seq_no", "store_id", "event_time", r["reading_id"].alias("reading_id"),
        F.when(r.isNull(), F.lit(default_temperature)).otherwise(r["temperature"]).alias("weather_temperature"),
        F.coalesce(r["weather"], F.lit("unknown")).alias("weather"), age.alias("age_seconds"),
        F.coalesce(age > stale_seconds, F.lit(True)).alias("is_stale"))


def correlation_sales(events: DataFrame) -> DataFrame:
    """Sales as the correlation job reads them, with ``_keep``: a time, store, quantity and price are required.

    Callers deduplicate by sequence number and then filter on ``_keep``, so the
    filter is not pushed into the parse.
    """
    p = parse_sales(events)
    return p.select("seq_no", "store_id", F.col("event_time").alias("sale_time"), "units_sold", "unit_price",
                    (F.col("units_sold") * F.col("unit_price")).alias("revenue"), "enqueued_time",
                    keep_condition(("event_time", "store_id", "units_sold", "unit_price")).alias("_keep"))


def correlation_readings(readings: DataFrame) -> DataFrame:
    """Cleaned readings with the correlation label: ``unknown`` if blank, else the lower-cased raw label."""
    raw = F.col("weather_raw")
    return readings.select(
        "reading_id", F.col("store_id").alias("r_store"), "reading_time", F.col("temperature").alias("r_temp"),
        F.when(raw.isNull() | (F.trim(raw) == ""), "unknown").otherwise(F.lower(raw)).alias("label"))


def correlation_inputs(events: DataFrame, readings: DataFrame, ticks: DataFrame):
    """Sales, labelled readings and ticks as the correlation job reads them."""
    sales = correlation_sales(events).dropDuplicates(["seq_no"]).where(F.col("_keep")).drop("_keep", "enqueued_time")
    return sales, correlation_readings(clean_weather(readings)), clean_stock(ticks)


def _bucketed(df: DataFrame, ts: str, bucket_us: int, copies: int) -> DataFrame:
    """Each row once per bucket its forward range can reach (its own and the next ``copies - 1``)."""
    b = F.floor(F.unix_micros(ts) / bucket_us)
    return df.withColumn("_bk", F.explode(F.sequence(b, b + (copies - 1))))


def _ticks_after(instants: DataFrame, ticks: DataFrame, span_us: int) -> DataFrame:
    """Price sum, number and greatest symbol of the ticks from each instant (``_at``) to ``span_us`` after it.

    Time is cut into buckets as long as the span, so a span is the end of one
    bucket and the start of the next. Running totals from either side of a
    bucket give both parts; instants and ticks are never paired. Instants
    without a tick are left out.
    """
    totals = {"price_sum": F.sum, "price_n": F.sum, "symbol": F.max}
    per_time = (ticks.groupBy(F.unix_micros("tick_time").alias("_x"))
                     .agg(F.sum("stock_price").alias("price_sum"), F.count("*").alias("price_n"),
                          F.max("stock_symbol").alias("symbol")))
    parts = []
    for ask, order in ((F.col("_at"), F.col("_x").desc()), (F.col("_at") + span_us, F.col("_x").asc())):
        line = per_time.unionByName(instants.select("_at", ask.alias("_x")), allowMissingColumns=True)
        reach = (Window.partitionBy(F.floor(F.col("_x") / span_us)).orderBy(order)
                 .rangeBetween(Window.unboundedPreceding, Window.currentRow))
        parts.append(line.select("_at", *[total(c).over(reach).alias(c) for c, total in totals.items()])
                         .where(F.col("_at").isNotNull() & F.col("price_n").isNotNull()))
    return parts[0].unionByName(parts[1]).groupBy("_at").agg(*[total(c).alias(c) for c, total in totals.items()])


def sale_feed_matches(sales: DataFrame, readings: DataFrame, ticks: DataFrame, horizon_seconds: int = 900) -> DataFrame:
    """One row per (sale, matched weather label) with the sale's measures and its reading and tick sums.

    A sale matches readings of its store and all ticks timed 0 to
    ``horizon_seconds`` after it (both ends inclusive); a sale without a
    matching reading keeps one row with a NULL label.
    """
    h_us = horizon_seconds * 1_000_000
    s2 = _bucketed(sales, "sale_time", h_us, 2)
    rb = readings.withColumn("_bk", F.floor(F.unix_micros("reading_time") / h_us))
    dt = F.unix_micros("reading_time") - F.unix_micros("sale_time")
    sr = (s2.join(rb, (s2.store_id == rb.r_store) & (s2._bk == rb._bk))
            .where((dt >= 0) & (dt <= h_us))
            .groupBy("seq_no", "label").agg(F.sum("r_temp").alias("temp_sum"), F.count("r_temp").alias("temp_n")))
    labelled = sales.join(sr, "seq_no", "left")
    later = _ticks_after(sales.select(F.unix_micros("sale_time").alias("_at")).distinct(), ticks, h_us)
    return labelled.withColumn("_at", F.unix_micros("sale_time")).join(later, "_at", "left").drop("_at")


def correlation_windows(matches: DataFrame, window: str = "15 minutes") -> DataFrame:
    """15-minute store × weather windows of matched sales with averages and a correlation signal."""
    g = (matches.groupBy(F.window("sale_time", window).alias("win"), "store_id", F.col("label").alias("weather"))
         .agg(F.sum("temp_sum").alias("_ts"), F.sum("temp_n").alias("_tc"), F.sum("price_sum").alias("_ps"),
              F.sum("price_n").alias("_pc"), F.max("symbol").alias("stock_symbol"), F.sum("revenue").alias("total_revenue"),
              F.sum("units_sold").alias("total_units"), F.count("*").alias("tx_count"),
              F.avg("unit_price").alias("avg_unit_price")))
    g = (g.withColumn("avg_temperature", F.when(F.col("_tc") > 0, F.col("_ts") / F.col("_tc")))
          .withColumn("avg_stock_price", F.when(F.col("_pc") > 0, F.col("_ps") / F.col("_pc"))))
    t, rev = F.col("avg_temperature"), F.col("total_revenue")
    signal = (F.when((t >= 32) & (rev > 5000), "hot_weather_high_revenue")
               .when((t <= 18) & (rev < 3000), "cold_weather_low_revenue")
               .when(F.col("avg_stock_price") > 250, "stock_bullish_sales_watch").otherwise("normal"))
    return g.select(F.col("win.end").alias("window_end"), "store_id", "weather", "avg_temperature", "avg_stock_price",
                    "stock_symbol", "total_revenue", F.col("total_units").cast("bigint").alias("total_units"),
                    "tx_count", "avg_unit_price", signal.alias("correlation_signal"))


def weather_sales_correlation(sales: DataFrame, readings: DataFrame, ticks: DataFrame, horizon_seconds: int = 900,
                              window: str = "15 minutes") -> DataFrame:
    """15-minute store × weather windows of sales joined to readings and ticks up to ``horizon`` later.

    A sale counts once per matched weather label (NULL label when none
    matched); temperature and stock price are averaged over the matching
    (sale, reading) and (sale, tick) pairs of the group.
    """
    return correlation_windows(sale_feed_matches(sales, readings, ticks, horizon_seconds), window)


def signal_kpi(correlation: DataFrame, as_of) -> DataFrame:
    """Per correlation signal over the last 24 hours: count, means, revenue and first / last window."""
    from storepulse.functions.numeric import to_decimal
    from storepulse.operators.reports import since

    r = since(correlation, "window_end", as_of, 86_400)
    return (r.groupBy("correlation_signal")
            .agg(F.count("*").alias("signal_count"),
                 to_decimal(F.coalesce(F.avg("avg_temperature"), F.lit(0.0)), 18, 4).alias("avg_temperature"),
                 to_decimal(F.coalesce(F.avg("avg_stock_price"), F.lit(0.0)), 18, 4).alias("avg_stock_price"),
                 to_decimal(F.coalesce(F.avg("total_revenue"), F.lit(0.0)), 18, 4).alias("avg_revenue"),
                 to_decimal(F.sum("total_revenue"), 18, 4).alias("total_revenue_24h"),
                 F.min("window_end").alias("first_window"), F.max("window_end").alias("last_window")))
