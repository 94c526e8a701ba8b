"""Rounding and safe arithmetic used by reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def half_up(c: Column, scale: int = 0) -> Column:
    """Round half away from zero (SQL ``ROUND``)."""
    return F.round(c, scale)


def half_even(c: Column, scale: int = 0) -> Column:
    """Round half to even (banker's rounding, as Python's ``round``)."""
    return F.bround(c, scale)


def to_decimal(c: Column, precision: int, scale: int) -> Column:
    """Cast to ``decimal(p, s)``; the cast rounds half away from zero."""
    return c.cast(f"decimal({precision},{scale})")


def ratio(num: Column, den: Column, when_zero=None) -> Column:
    """num / den as double; ``when_zero`` (default NULL) when den is 0 or NULL."""
    out = F.try_divide(num.cast("double"), den.cast("double"))
    out = F.when(den != 0, out)
    return out if when_zero is None else F.coalesce(out, F.lit(when_zero))


def md5_bucket(key: Column, buckets: int) -> Column:
    """Stable bucket of a key: first 8 hex digits of md5 of its text, modulo ``buckets``."""
    return F.pmod(F.conv(F.substring(F.md5(key.cast("string")), 1, 8), 16, 10).cast("bigint"), F.lit(buckets))
