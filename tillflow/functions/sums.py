"""Sums of doubles that do not depend on the order of the rows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Up to 18 digits before the point and 10 after it are added exactly.
DIGITS = "decimal(28,10)"
LARGEST = 1e17


def exact_sum(value: Column | str) -> Column:
    """The sum of a double column without its nulls, the same bits for any split into tasks or micro-batches.

    Values are added as decimals, to ten places after the point, and the sum
    is rounded to a double once. NaN, infinities and values from 1e17 on are
    added as doubles beside that, so they show in the sum as ever.
    """
    value = (F.col(value) if isinstance(value, str) else value).cast("double")
    plain = ~F.isnan(value) & (F.abs(value) < LARGEST)
    exact, rest = F.sum(F.when(plain, value).cast(DIGITS)).cast("double"), F.sum(F.when(~plain, value))
    return F.when(rest.isNull(), exact).otherwise(F.coalesce(exact, F.lit(0.0)) + rest)
