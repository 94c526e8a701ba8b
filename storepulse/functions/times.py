"""Time parsing and formatting shared by the feeds and reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 instant accepted from producers: seconds, optional fraction, then Z or an offset.
ISO_INSTANT = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})$"


# Timestamp text the sales gate accepts: seconds then Z, a fraction then Z, or seconds then an offset.
GATE_INSTANT = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(Z|\.\d{1,6}Z|[+-]\d{2}:\d{2})$"


def parse_instant(text: Column) -> Column:
    """UTC instant of ISO text ``YYYY-MM-DDTHH:MM:SS[.f](Z|+HH:MM|-HH:MM)``; other text gives NULL."""
    return F.when(text.rlike(ISO_INSTANT), text.try_cast("timestamp"))


def parse_gate_instant(text: Column) -> Column:
    """UTC instant of timestamp text in one of the gate's three accepted forms; other text gives NULL."""
    return F.when(text.rlike(GATE_INSTANT), text.try_cast("timestamp"))


def whole_seconds(ts: Column) -> Column:
    """Seconds since the epoch, truncated to the whole second."""
    return F.unix_seconds(ts)


def hours_after(day: Column, hours: Column) -> Column:
    """Timestamp of a date plus a number of hours."""
    return F.timestamp_seconds(F.unix_seconds(day.cast("timestamp")) + hours.cast("bigint") * 3600)


def floor_to(ts: Column, seconds: int) -> Column:
    """Floor a timestamp to a multiple of ``seconds`` since the epoch (UTC-aligned buckets)."""
    return F.timestamp_seconds(F.floor(F.unix_micros(ts) / F.lit(seconds * 1_000_000)) * seconds)


def text_utc(ts: Column) -> Column:
    """``YYYY-MM-DD HH:MM:SS`` of a timestamp in a UTC session, fraction dropped."""
    return F.date_format(ts, "yyyy-MM-dd HH:mm:ss")


def iso_z(ts: Column) -> Column:
    """ISO-8601 UTC text ending in ``Z`` with microseconds."""
    return F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'")
