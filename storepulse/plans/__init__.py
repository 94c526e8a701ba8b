"""Jobs bound to a folder of tables: each takes ``(spark, tables_dir)`` and returns a DataFrame.

``tables_dir`` holds one Parquet dataset per table (``sale_events.parquet``,
``products.parquet``, ...). Jobs read only what they need; Catalyst prunes
columns and pushes filters into each scan.
"""
