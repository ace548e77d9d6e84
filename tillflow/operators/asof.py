"""Give every row the newest earlier value of its key, also where a few keys hold most of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_before(rows: DataFrame, values: DataFrame, key: str, at: str, order: list[str], stretch_seconds: int = 3600) -> DataFrame:
    """``rows`` with ``latest``: the last of ``values`` with the same ``key``, in ``order``, whose time is not after ``at``.

    ``order`` starts with the time of the values; ``latest`` is a struct of
    their columns, null if there is none or the key is null. Rows and values
    meet within stretches of time, so a key's rows spread over as many tasks
    as it has stretches. What a stretch inherits comes from a table with one
    row for each key and stretch.
    """
    stretch = lambda time: F.floor(F.unix_micros(time) / (stretch_seconds * 1_000_000))
    row, held = F.struct(*rows.columns), F.struct(*order, *[c for c in values.columns if c not in order])
    no = lambda df, column: F.lit(None).cast(df.select(column.alias("c")).schema["c"].dataType)
    value = values.where(F.col(key).isNotNull()).select(F.col(key).alias("k"), stretch(order[0]).alias("s"), held.alias("v"))
    keyed = rows.where(F.col(key).isNotNull()).select(F.col(key).alias("k"), stretch(at).alias("s"), F.col(at).alias("t"), row.alias("r"))

    # The newest value before each stretch that holds rows.
    last = value.groupBy("k", "s").agg(F.max("v").alias("v")).withColumn("asked", F.lit(0))
    asked = keyed.groupBy("k", "s").agg(F.lit(1).alias("asked")).withColumn("v", no(values, held))
    stretches = last.unionByName(asked).groupBy("k", "s").agg(F.max("v").alias("v"), F.max("asked").alias("asked"))
    before = F.last("v", True).over(Window.partitionBy("k").orderBy("s").rowsBetween(Window.unboundedPreceding, -1))
    inherited = stretches.withColumn("v", before).where("asked = 1 and v is not null").drop("asked")

    offered = value.unionByName(inherited).select("k", "s", F.col("v")[order[0]].alias("t"), "v", no(rows, row).alias("r"))
    met = offered.unionByName(keyed.withColumn("v", no(values, held)))
    # At the same time values come before rows, and in their own order.
    so_far = Window.partitionBy("k", "s").orderBy("t", F.col("r").isNotNull(), "v").rowsBetween(Window.unboundedPreceding, 0)
    found = met.withColumn("latest", F.last("v", True).over(so_far)).where("r is not null").select("r.*", "latest")
    return found.unionByName(rows.where(F.col(key).isNull()).withColumn("latest", no(values, held)))
