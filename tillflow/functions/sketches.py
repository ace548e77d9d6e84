"""Approximate aggregates in bounded memory."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def distinct_estimate(col: str, lg_k: int) -> Column:
    """HyperLogLog estimate of the distinct values of a string column, as a double.

    Sketches skip empty strings, so an empty string is counted beside them.
    """
    sketched = F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(col, lg_k)), F.lit(0))
    return (sketched + F.coalesce(F.max((F.col(col) == "").cast("int")), F.lit(0))).cast("double")
