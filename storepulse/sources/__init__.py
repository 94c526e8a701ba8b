"""Readers and writers: Parquet tables, message streams, files and JDBC."""
