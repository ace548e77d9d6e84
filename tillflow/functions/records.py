"""Shape rows into keyed topic records and back."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def keyed(df: DataFrame, key: Column | str | None, value: Column) -> DataFrame:
    """A ``(key, value)`` record per row; ``key`` may be None for unkeyed records."""
    key_col = F.lit(None).cast("string") if key is None else (F.col(key) if isinstance(key, str) else key)
    return df.select(key_col.alias("key"), value.alias("value"))


def as_text(df: DataFrame) -> DataFrame:
    """Topic records with key and value read as UTF-8 text, coordinates kept."""
    return df.select(
        F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"),
        "topic",
        "partition",
        "offset",
        "timestamp",
    )


def decode_once(df: DataFrame, keep: list, expr: Column, name: str) -> DataFrame:
    """``keep`` columns plus ``expr`` (a decoded payload) as ``name``, computed once per row.

    The decoded value comes out of a one-element generator, so later filters
    on its fields stay above it instead of being pushed down into a second
    copy of the parse; every payload is decoded exactly once.
    """
    return df.select(*keep, F.explode_outer(F.array(expr)).alias(name))
