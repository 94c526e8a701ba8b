"""Promotion attribution: which campaigns a sale qualifies for, and the offer that results.

The rules are a table. It is small by nature (a marketing calendar), so its rows become one constant array that
every sale is checked against inside the scan stage, without a join.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_RULES = 10_000


def _fits(rule: Column) -> Column:
    """Whether a sale meets every condition that the rule sets; a condition left null is not set."""
    sold, hour = F.col("event_time"), F.hour("event_time")
    day = F.weekday(sold) + 1
    since, until = F.coalesce(rule["hour_from"], F.lit(0)), F.coalesce(rule["hour_to"], F.lit(23))
    overnight = since > until
    conditions = (
        rule["weekdays"].isNull() | F.array_contains(rule["weekdays"], day.cast("long")),
        F.when(overnight, (hour >= since) | (hour <= until)).otherwise(hour.between(since, until)),
        rule["day_from"].isNull() | (F.dayofmonth(sold) >= rule["day_from"]),
        rule["categories"].isNull() | F.coalesce(F.array_contains(rule["categories"], F.col("category")), F.lit(False)),
        rule["weather"].isNull() | F.col("weather").eqNullSafe(rule["weather"]),
        rule["store_id"].isNull() | F.col("store_id").eqNullSafe(rule["store_id"]),
        rule["holiday"].isNull() | F.col("holiday").cast("int").eqNullSafe(rule["holiday"]),
    )
    fits = F.lit(True)
    for condition in conditions:
        fits &= condition
    return fits


def attribute_promotions(tx: DataFrame, rules: DataFrame, max_discount: float = 0.3, max_boost: float = 1.5) -> DataFrame:
    """Per sale the names of the rules it fits, and the best discount and quantity boost among them.

    Discount and boost are capped. ``promotion`` joins the distinct names in order, or is ``none``. More than
    ``MAX_RULES`` rules are refused, as they no longer fit a constant.
    """
    rows = [json.loads(x[0]) for x in rules.select(F.to_json(F.struct("*"))).limit(MAX_RULES + 1).collect()]
    if len(rows) > MAX_RULES:
        raise ValueError(f"more than {MAX_RULES} promotion rules")
    known = F.from_json(F.lit(json.dumps(rows)), f"array<{rules.schema.simpleString()}>")
    sales = tx.select("seq_no", "store_id", "category", "event_time", F.filter(known, _fits).alias("_fitting"))
    names = F.array_sort(F.array_distinct(F.transform("_fitting", lambda x: x["rule_name"])))

    def best(field: str, none: float, most: float) -> Column:
        found = F.array_max(F.transform("_fitting", lambda x: x[field]))
        return F.least(F.coalesce(found, F.lit(none)), F.lit(most)).alias(field)

    return sales.select(
        "seq_no", "store_id", "category", "event_time", names.alias("rules"),
        F.when(F.size("_fitting") == 0, "none").otherwise(F.array_join(names, "+")).alias("promotion"),
        best("discount", 0.0, max_discount), best("qty_boost", 1.0, max_boost))
