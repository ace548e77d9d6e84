"""Draw bounded samples that are the same in every run."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def lot(*columns: str) -> Column:
    """A number from 0 to 1 that the named columns' values decide."""
    return F.pmod(F.xxhash64(F.lit(17), *columns), F.lit(1 << 30)) / F.lit(1 << 30)


def bounded_sample(df: DataFrame, rows: int, *columns: str) -> DataFrame:
    """About ``rows`` rows of ``df``, never more, drawn by the values of ``columns``; all rows if there are no more."""
    share = rows / max(df.count(), 1)
    return df.where(lot(*columns) < share * 0.98).limit(rows) if share < 1 else df
