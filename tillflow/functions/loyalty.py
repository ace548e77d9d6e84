"""Loyalty arithmetic: promised points per invoice and granted points per line."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillflow.functions.sums import exact_sum

LOYALTY_RATE = 0.2

INT_MIN = -2147483648.0
INT_MAX = 2147483647.0


def earned_points(amount: Column, rate: float = LOYALTY_RATE) -> Column:
    """Points promised for an invoice: ``amount * rate`` as an unrounded double."""
    return amount * F.lit(rate)


def line_points(total_value: Column, rate: float = LOYALTY_RATE) -> Column:
    """Points granted for one line: ``total_value * rate`` truncated toward zero to a 32-bit int.

    A product that is NaN or does not fit in 32 bits grants nothing (null), so
    one bad line can neither fail a stream nor poison a customer's total.
    """
    product = total_value * F.lit(rate)
    fits = ~F.isnan(product) & (product > F.lit(INT_MIN - 1.0)) & (product < F.lit(INT_MAX + 1.0))
    return F.when(fits, product).cast("int")


def reward_totals(total_value: Column, rate: float = LOYALTY_RATE) -> list[Column]:
    """The two running reward aggregates over line items: purchase and granted points."""
    return [
        exact_sum(total_value).alias("TotalPurchase"),
        F.sum(line_points(total_value, rate)).cast("bigint").alias("AggregatedRewards"),
    ]
