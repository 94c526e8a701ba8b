"""Structured Streaming jobs: ingest, archive, windowed summaries, tiles, alerts and feeds.

Each job takes a streaming DataFrame (or a source folder), writes to a file
sink with its own checkpoint, and returns the running ``StreamingQuery``.
Sales land once in the transactions table; downstream jobs stream from that
table, so each sink restarts independently.
"""
