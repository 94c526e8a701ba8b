"""storepulse: retail sales analytics on Apache Spark.

The library turns raw sales messages, weather and stock feeds, till order lines,
forecasts and operational logs into validated transactions, dashboard reports,
BI measures, anomaly alerts, demand models and model-monitoring verdicts.

Every operator is a function from DataFrames to a DataFrame, so Catalyst sees
one plan per report and can prune columns, push filters and pick join
strategies. Jobs in :mod:`storepulse.plans` bind the operators to a folder of
Parquet tables; streaming jobs live in :mod:`storepulse.streaming`.
"""

__version__ = "0.1.0"
