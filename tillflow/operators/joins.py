"""Equi-joins of two tables or streams, optionally bounded in time.

A time-bounded join pairs rows whose keys are equal and whose right-hand time
falls within ``[left_time + lower, left_time + upper]``. Rather than comparing
every pair of a key (a hot key would then produce a quadratic candidate set in
one task), both sides also join on a time bucket of width ``upper - lower``:
each left row is sent to the two buckets its range can touch, so the
candidates of a key are only rows close in time. On streams the same range
condition lets Spark expire join state on both sides once the watermarks pass.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class TimeBound:
    """Right time must lie in ``[left_time + lower_seconds, left_time + upper_seconds]``, both ends inclusive."""

    left_time: str
    right_time: str
    upper_seconds: int
    lower_seconds: int = 0


def join_streams(
    left: DataFrame,
    right: DataFrame,
    on: list[tuple[str, str]],
    within: TimeBound | None = None,
) -> DataFrame:
    """Inner join giving every matching pair; key columns are compared exactly.

    ``on`` lists (left column, right column) pairs. Column names of the two
    sides must not clash. Without ``within`` the join keeps all rows of a key,
    which on streams means state that never expires.
    """
    cond = [left[a] == right[b] for a, b in on]
    if within is None:
        return left.join(right, cond, "inner")

    width_us = (within.upper_seconds - within.lower_seconds) * 1_000_000
    if width_us <= 0:
        raise ValueError("the time bound must have upper_seconds > lower_seconds")
    lower_us = within.lower_seconds * 1_000_000
    left_b = left.withColumn(
        "_bucket",
        F.explode(
            F.sequence(
                F.floor((F.unix_micros(F.col(within.left_time)) + F.lit(lower_us)) / F.lit(width_us)),
                F.floor((F.unix_micros(F.col(within.left_time)) + F.lit(lower_us)) / F.lit(width_us)) + 1,
            )
        ),
    )
    right_b = right.withColumn("_rbucket", F.floor(F.unix_micros(F.col(within.right_time)) / F.lit(width_us)))
    lt = left_b[within.left_time]
    rt = right_b[within.right_time]
    cond = [left_b[a] == right_b[b] for a, b in on]
    cond += [
        left_b["_bucket"] == right_b["_rbucket"],
        rt >= lt + F.expr(f"INTERVAL {within.lower_seconds} SECONDS"),
        rt <= lt + F.expr(f"INTERVAL {within.upper_seconds} SECONDS"),
    ]
    return left_b.join(right_b, cond, "inner").drop("_bucket", "_rbucket")
