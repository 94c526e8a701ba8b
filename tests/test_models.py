"""Demand-model operators: AdaBoost laws, promotion rules."""

from __future__ import annotations

import datetime as dt
from storepulse.operators.promotions import attribute_promotions


def test_promotion_rules_combine(spark):
    # Made-up rules, and a made-up holiday lunch sale of a beverage on a rainy Monday.
    rules = spark.createDataFrame(
        [(1, "lunch", [1, 2], 11, 13, None, ["Beverage"], None, None, None, 0.12, 1.3),
         (2, "rain", None, None, None, None, None, "rainy", None, None, 0.4, 1.1),
         (3, "rain", None, 22, 12, 16, None, None, "S009", 1, 0.1, 1.9),
         (4, "never", None, None, None, None, [], None, None, None, 0.5, 2.0),
         (5, "weekend", [6, 7], None, None, None, None, None, None, None, 0.5, 2.0)],
        "rule_id long, rule_name string, weekdays array<long>, hour_from int, hour_to int, day_from int, "
        "categories array<string>, weather string, store_id string, holiday int, discount double, qty_boost double")
    t = dt.datetime(2026, 2, 16, 12, 0)
    tx = spark.createDataFrame([(1, t, "S009", "Beverage", 1, "rainy"), (2, dt.datetime(2026, 2, 10, 3, 0), "S009",
                                                                        "Toys", 0, "sunny")],
                               "seq_no long, event_time timestamp, store_id string, category string, holiday long, "
                               "weather string")
    got = {r.seq_no: r for r in attribute_promotions(tx, rules).collect()}
    assert got[1].promotion == "lunch+rain" and got[1].rules == ["lunch", "rain"]
    assert got[1].discount == 0.3 and got[1].qty_boost == 1.5
    assert got[2].promotion == "none" and got[2].discount == 0.0 and got[2].qty_boost == 1.0
