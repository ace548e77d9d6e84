"""Folds over a table or stream: whole-input reduce, count by value and reduce by key.

On a streaming DataFrame these are running, all-time results. For results per
micro-batch, call the same function inside ``foreachBatch``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame


def reduce(df: DataFrame, *aggs: Column) -> DataFrame:
    """Fold all rows into one with associative, commutative aggregates."""
    return df.agg(*aggs)


def count_by_value(df: DataFrame, col: str) -> DataFrame:
    """Frequency of each value of ``col``; null is a value of its own."""
    return df.groupBy(col).count()


def reduce_by_key(df: DataFrame, keys: list[str], *aggs: Column) -> DataFrame:
    """Fold values per key.

    Spark combines partial results on the map side before the shuffle, so a
    key holding a large share of the rows still sends one row per partition.
    The reduce-side task count is ``spark.sql.shuffle.partitions``, coalesced
    at run time by adaptive execution.
    """
    return df.groupBy(*keys).agg(*aggs)
