"""Compare each row with the previous row of its key, without putting a hot key in one task.

Rows are ordered per key within time buckets, so a key's rows spread over
as many window partitions as it has buckets. The first row of a bucket takes
its predecessor from the last row of the key's previous non-empty bucket,
found on a summary table with one row per key and bucket.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_previous(df: DataFrame, key: str, order: list[str], bucket: Column, carry: list[str]) -> DataFrame:
    """Add ``prev_<c>`` for each ``carry`` column: its value on the key's previous row in ``order``.

    ``bucket`` must be monotone in ``order`` (for example the day of the first
    order column). Null keys form one key of their own. The first row of a
    key gets nulls.
    """
    keyed = df.withColumn("_kn", F.col(key).isNull()).withColumn("_k", F.coalesce(F.col(key), F.lit(""))).withColumn(
        "_b", bucket
    )
    in_bucket = Window.partitionBy("_k", "_kn", "_b").orderBy(*order)
    local = keyed.select(
        "*",
        F.row_number().over(in_bucket).alias("_rn"),
        *[F.lag(c).over(in_bucket).alias(f"_lag_{c}") for c in carry],
    )
    extra = [c for c in carry if c not in order]
    last_rows = keyed.groupBy("_k", "_kn", "_b").agg(F.max(F.struct(*order, *extra)).alias("_last"))
    previous_bucket = last_rows.select(
        "_k", "_kn", "_b", F.lag("_last").over(Window.partitionBy("_k", "_kn").orderBy("_b")).alias("_prev_last")
    )
    joined = local.join(previous_bucket, on=["_k", "_kn", "_b"], how="left")
    out = joined.select(
        *df.columns,
        *[
            F.when(F.col("_rn") == 1, F.col("_prev_last")[c]).otherwise(F.col(f"_lag_{c}")).alias(f"prev_{c}")
            for c in carry
        ],
    )
    return out
