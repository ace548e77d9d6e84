"""Dates and timestamps from epoch milliseconds, null where the value is outside the years 1 to 9999."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_MS = 86_400_000
FIRST_MS = -62_135_596_800_000
LAST_MS = 253_402_300_799_999


def _dated(ms: Column) -> Column:
    return F.when(ms.between(FIRST_MS, LAST_MS), ms)


def utc_day(ms: Column) -> Column:
    """UTC calendar date of epoch milliseconds, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(_dated(ms) / F.lit(DAY_MS)).cast("int"))


def utc_time(ms: Column | str) -> Column:
    """UTC timestamp of epoch milliseconds."""
    return F.timestamp_millis(_dated(F.col(ms) if isinstance(ms, str) else ms))
