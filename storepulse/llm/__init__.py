"""Text operators for preparing language-model training data on Spark.

Each module holds one operator: functions from DataFrames to DataFrames. ``jobs`` binds them to a folder
of tables. Nothing outside this subpackage imports it.
"""
