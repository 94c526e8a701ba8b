"""Validation gates for incoming messages and requests.

* :func:`validate_sales` gives each sales message the first failing rule as a
  stable reason code, so rejects can be quarantined and counted.
* :func:`clean_valid_sales` normalizes the messages that passed.
* :func:`check_event_contract` is the stricter producer-side schema check.
* :func:`replay_status` classifies log lines as blank, malformed or parsed.
* :func:`validate_requests` reports every field error of a scoring request.
* :func:`ingest_web_orders` checks orders posted through the web app.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storepulse.functions import jsonfields as J
from storepulse.functions.times import parse_gate_instant
from storepulse.operators.ingest import SALE_FIELDS
from storepulse.sources.tables import sized_broadcast

# Reason codes of the sales gate, in rule order.
SALES_REASONS = (
    "malformed", "missing_fields", "type_error", "quantity_out_of_range", "price_out_of_range",
    "unknown_store", "unknown_product", "invalid_timestamp", "stale_timestamp", "duplicate", "ok",
)


def _raw(name: str) -> Column:
    return F.col(f"_j_{name}")


def _kind(name: str) -> Column:
    return F.col(f"_jk_{name}")


def _typed_sales(events: DataFrame) -> DataFrame:
    df = J.with_fields(events.dropDuplicates(["seq_no"]), "body", SALE_FIELDS)
    return df.select(
        "seq_no", "enqueued_time", "body", F.col("_j_obj").alias("is_object"),
        *[_kind(n).alias(f"k_{n}") for n in SALE_FIELDS],
        J.string_of(_raw("timestamp"), _kind("timestamp")).alias("timestamp_text"),
        F.coalesce(J.text_of(_raw("store_id"), _kind("store_id"), J.number_as_written(F.col("body"), "store_id")),
                   F.lit("None")).alias("store_text"),
        F.coalesce(J.text_of(_raw("product_id"), _kind("product_id"), J.number_as_written(F.col("body"), "product_id")),
                   F.lit("None")).alias("product_text"),
        J.whole_number_of(_raw("quantity"), _kind("quantity"), allow_boolean=True).alias("quantity"),
        J.real_number_of(_raw("price"), _kind("price"), allow_boolean=True).alias("price"),
        J.real_number_of(_raw("temperature"), _kind("temperature")).alias("temperature_value"),
        J.text_of(_raw("weather"), _kind("weather")).alias("weather_text"),
        J.whole_number_of(_raw("holiday"), _kind("holiday"), allow_boolean=True).alias("holiday_value"),
    )


def validate_sales(events: DataFrame, stores: DataFrame, products: DataFrame,
                   max_skew_hours: int = 24, detail: bool = False) -> DataFrame:
    """One row per message (seq_no) with ``is_valid`` and the first failing ``reason``.

    Rules in order: malformed body; missing timestamp, store, product,
    quantity or price (an explicit null counts as present); quantity or price
    of the wrong type (a boolean counts as 1 or 0); quantity outside 1-100; price outside 0.01-10000;
    unknown store or product (exact text, null as ``None``); timestamp not
    ISO text; more than ``max_skew_hours`` from arrival; a duplicate of an
    earlier message that passed every other rule. ``detail`` keeps the typed
    fields for :func:`clean_valid_sales`.
    """
    t = _typed_sales(events)
    store_ids = sized_broadcast(stores.select(F.col("store_id").alias("store_text")).distinct()
                                .withColumn("_store_known", F.lit(True)))
    product_ids = sized_broadcast(products.select(F.col("product_id").alias("product_text")).distinct()
                                  .withColumn("_product_known", F.lit(True)))
    t = t.join(store_ids, "store_text", "left").join(product_ids, "product_text", "left")
    event_time = parse_gate_instant(F.col("timestamp_text"))
    missing = F.lit(False)
    for n in ("timestamp", "store_id", "product_id", "quantity", "price"):
        missing = missing | (F.col(f"k_{n}") == J.MISSING)
    pre = (
        F.when(~F.col("is_object"), "malformed")
        .when(missing, "missing_fields")
        .when(F.col("quantity").isNull() | F.col("price").isNull(), "type_error")
        .when(~F.col("quantity").between(1, 100), "quantity_out_of_range")
        .when(~F.col("price").between(0.01, 10000), "price_out_of_range")
        .when(F.col("_store_known").isNull(), "unknown_store")
        .when(F.col("_product_known").isNull(), "unknown_product")
        .when(event_time.isNull(), "invalid_timestamp")
        .when(F.abs(F.unix_micros(event_time) - F.unix_micros(F.col("enqueued_time")))
              > F.lit(max_skew_hours * 3600 * 1_000_000), "stale_timestamp")
    )
    t = t.withColumn("_pre", pre).withColumn("event_time", event_time)
    # Rejected messages would share few keys (all NULL when malformed), so each is a group of its own.
    rejected = F.when(F.col("_pre").isNotNull(), F.col("seq_no"))
    same_sale = Window.partitionBy("timestamp_text", "store_text", "product_text", "quantity", "price", rejected)
    copy_no = F.row_number().over(same_sale.orderBy("seq_no"))
    reason = F.coalesce(F.col("_pre"), F.when(copy_no > 1, F.lit("duplicate")), F.lit("ok"))
    out = t.withColumn("reason", reason).withColumn("is_valid", F.col("reason") == "ok")
    if detail:
        return out
    return out.select("seq_no", "is_valid", "reason")


def clean_valid_sales(validated: DataFrame) -> DataFrame:
    """Normalize messages that passed :func:`validate_sales` (called with ``detail=True``).

    Ids trimmed and upper-cased; price rounded half to even at 2 decimals;
    revenue = quantity times the unrounded price, rounded the same way;
    temperature 0 when missing or not numeric; weather lower-cased (not
    trimmed), ``unknown`` when missing or null; holiday 0 when not a whole
    number (true counts as 1).
    """
    ok = validated.where(F.col("reason") == "ok")
    return ok.select(
        "seq_no", "timestamp_text",
        F.upper(F.trim("store_text")).alias("store_id"),
        F.upper(F.trim("product_text")).alias("product_id"),
        F.col("quantity").cast("bigint").alias("quantity"),
        F.bround("price", 2).alias("price"),
        F.bround(F.col("quantity") * F.col("price"), 2).alias("revenue"),
        F.coalesce("temperature_value", F.lit(0.0)).alias("temperature"),
        F.coalesce(F.lower("weather_text"), F.lit("unknown")).alias("weather"),
        F.coalesce("holiday_value", F.lit(0)).cast("bigint").alias("holiday"),
    )


def validation_summary(validated: DataFrame) -> DataFrame:
    """Messages per reason with their share of all messages; shares sum to 1."""
    counts = validated.groupBy("reason").agg(F.count("*").alias("messages"))
    total = F.sum("messages").over(Window.partitionBy())
    return counts.select(
        "reason", (F.col("reason") == "ok").alias("is_valid"), "messages",
        (F.col("messages") / total).alias("share"),
    )


def check_event_contract(events: DataFrame) -> DataFrame:
    """Strict schema check of every message: all eight fields with the right JSON types.

    ``failed_check`` is ``malformed``, ``missing``, ``type:FIELD`` for the
    first mistyped field, ``holiday`` (not 0 / 1), ``quantity`` (not > 0),
    ``price`` (not > 0), or NULL when the message passes. Booleans count as
    integers; an explicit null matches no type.
    """
    t = J.with_fields(events.dropDuplicates(["seq_no"]), "body", SALE_FIELDS)
    raw_q = F.get_json_object("body", "$.quantity")
    raw_h = F.get_json_object("body", "$.holiday")
    k = {n: _kind(n) for n in SALE_FIELDS}
    numeric = (J.INTEGER, J.NUMBER, J.BOOLEAN)
    ok_type = {
        "timestamp": k["timestamp"] == J.STRING,
        "store_id": k["store_id"] == J.STRING,
        "product_id": k["product_id"] == J.STRING,
        "quantity": ((k["quantity"] == J.INTEGER) & J.raw_is_integer_text(raw_q)) | (k["quantity"] == J.BOOLEAN),
        "price": k["price"].isin(*numeric),
        "temperature": k["temperature"].isin(*numeric),
        "weather": k["weather"] == J.STRING,
        "holiday": ((k["holiday"] == J.INTEGER) & J.raw_is_integer_text(raw_h)) | (k["holiday"] == J.BOOLEAN),
    }
    missing = F.lit(False)
    for n in SALE_FIELDS:
        missing = missing | (k[n] == J.MISSING)
    holiday = J.whole_number_of(_raw("holiday"), k["holiday"], allow_boolean=True)
    quantity = J.whole_number_of(_raw("quantity"), k["quantity"], allow_boolean=True)
    price = F.try_variant_get(_raw("price"), "$", "double")
    check = F.when(~F.col("_j_obj"), "malformed").when(missing, "missing")
    for n in SALE_FIELDS:
        check = check.when(~ok_type[n], f"type:{n}")
    check = (check.when(~holiday.isin(0, 1), "holiday")
                  .when(~(quantity > 0), "quantity")
                  .when(~(F.coalesce(price, F.try_variant_get(_raw("price"), "$", "boolean").cast("double")) > 0), "price"))
    return t.select("seq_no", check.isNull().alias("passes"), check.alias("failed_check"))


def replay_status(events: DataFrame) -> DataFrame:
    """Classify each distinct message body as ``blank``, ``malformed`` or ``parsed``.

    ``field_count`` is the number of top-level keys of parsed lines.
    """
    t = events.dropDuplicates(["seq_no"]).select(
        "seq_no", "body", J.is_object(J.parse_body(F.col("body"))).alias("_obj"))
    status = (F.when(F.trim(F.regexp_replace("body", r"\s", " ")) == "", "blank")
               .when(~F.col("_obj"), "malformed").otherwise("parsed"))
    return t.select(
        "seq_no", status.alias("status"),
        F.when(F.col("_obj"), F.size(F.json_object_keys("body"))).cast("int").alias("field_count"),
        "body",
    )


def ingest_web_orders(orders: DataFrame, max_quantity: int = 100_000, max_revenue: float = 10_000_000.0) -> DataFrame:
    """Check web orders (order_ref, store_id, product_id, quantity, revenue, event_time, category).

    First failing rule: blank ids ``missing_id``; quantity outside
    0-``max_quantity`` ``bad_quantity``; revenue outside 0-``max_revenue``
    ``bad_revenue``; else ``ok``. Valid rows get unit price = revenue /
    quantity rounded half away from zero (revenue when quantity is 0) and
    category ``Unknown`` when missing.
    """
    blank = (F.col("store_id").isNull() | (F.trim("store_id") == "") | F.col("product_id").isNull()
             | (F.trim("product_id") == ""))
    reason = (F.when(blank, "missing_id")
               .when(F.col("quantity").isNull() | ~F.col("quantity").between(0, max_quantity), "bad_quantity")
               .when(F.col("revenue").isNull() | ~F.col("revenue").between(0, max_revenue), "bad_revenue")
               .otherwise("ok"))
    o = orders.withColumn("reason", reason)
    ok = F.col("reason") == "ok"
    price = F.when(F.col("quantity") == 0, F.col("revenue")).otherwise(F.round(F.col("revenue") / F.col("quantity"), 2))
    return o.select("order_ref", "reason", "store_id", "product_id", "quantity", "revenue",
                    F.when(ok, price).alias("unit_price"),
                    F.when(ok, F.coalesce("category", F.lit("Unknown"))).otherwise(F.col("category")).alias("category"),
                    "event_time")


def web_order_sales(checked: DataFrame) -> DataFrame:
    """Valid web orders as rows of the transactions table; they come from no message, so ``seq_no`` is null."""
    known = {"units_sold": F.col("quantity").cast("bigint"), "event_date": F.to_date("event_time")}
    given = ("event_time", "store_id", "product_id", "unit_price", "revenue", "category")
    return checked.where("reason = 'ok'").select(*given, *(c.alias(n) for n, c in known.items()))


def append_web_orders(checked: DataFrame, table: str, rejected_dir: str) -> None:
    """Append valid orders to the catalog table of transactions and write the others with their reason."""
    spark = checked.sparkSession
    found = web_order_sales(checked)
    target = spark.table(table).schema
    found.select(*(F.col(f.name) if f.name in found.columns else F.lit(None).cast(f.dataType).alias(f.name)
                   for f in target)).write.insertInto(table)
    checked.where("reason != 'ok'").write.mode("append").parquet(rejected_dir)
