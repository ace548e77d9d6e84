"""Activity spells: runs of a key's events with no gap over a limit.

Batch: events are first folded into one segment per key and gap-wide time
bucket (no gap inside a bucket can exceed the limit), which is a plain partial
aggregation, so a hot key is spread over many buckets before any shuffle.
Only the small segment table is then ordered per key to chain segments into
spells.

Streaming: session windows keep the open spells of each key in state, as one
row of aggregates per spell, and emit a spell once the event-time watermark has
passed its end by the gap, so no later event could extend it. Late events are
merged where they belong, as long as they are within the watermark delay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SESSION_STATE = "sessionWindowStateStoreSaveExec"


def spells(df: DataFrame, key: str, time_ms: str, value: str, gap_ms: int) -> DataFrame:
    """Batch spells per ``key`` over epoch-millisecond ``time_ms``: a gap of exactly ``gap_ms`` continues.

    Returns key, spell_start_ms, spell_end_ms, events (count) and amount (sum
    of ``value``, nulls skipped).
    """
    segments = (
        df.groupBy(key, F.floor(F.col(time_ms) / F.lit(gap_ms)).alias("_bucket"))
        .agg(
            F.min(time_ms).alias("_first"),
            F.max(time_ms).alias("_last"),
            F.count(F.lit(1)).alias("_events"),
            F.sum(value).alias("_amount"),
        )
    )
    by_key = Window.partitionBy(key).orderBy("_first")
    chained = segments.withColumn(
        "_starts",
        F.when(
            F.col("_first") - F.lag("_last").over(by_key) <= F.lit(gap_ms), F.lit(0)
        ).otherwise(F.lit(1)),
    ).withColumn("_spell", F.sum("_starts").over(by_key.rowsBetween(Window.unboundedPreceding, 0)))
    return chained.groupBy(key, "_spell").agg(
        F.min("_first").alias("spell_start_ms"),
        F.max("_last").alias("spell_end_ms"),
        F.sum("_events").alias("events"),
        F.sum("_amount").alias("amount"),
    ).drop("_spell")


def streamed_spells(df: DataFrame, key: str, event_time: str, value: str, gap_ms: int) -> DataFrame:
    """Streaming spells per ``key``, each emitted once: key, spell_start, spell_end, events, amount.

    ``df`` needs a watermark on the timestamp ``event_time``. A session takes
    in what starts up to its end, so a gap of exactly ``gap_ms`` continues.
    """
    session = F.session_window(event_time, f"{gap_ms} milliseconds")
    found = df.groupBy(key, session).agg(
        F.min(event_time).alias("spell_start"),
        F.max(event_time).alias("spell_end"),
        F.count(F.lit(1)).alias("events"),
        F.sum(value).alias("amount"),
    )
    return found.drop("session_window")


def open_spells(spark: SparkSession, checkpoint: str, key: str) -> DataFrame:
    """Spells still open in the state of a stopped ``streamed_spells`` query, read from its checkpoint.

    A bounded run (``available_now``) ends with the newest spells not yet
    expired; together with the spells the query emitted they give every spell
    of the input. Uses Spark's state data source, so it reads the checkpoint
    the query left, on any file system.
    """
    states = spark.read.format("state-metadata").load(checkpoint)
    operator = states.filter(F.col("operatorName") == SESSION_STATE).first()["operatorId"]
    state = spark.read.format("statestore").option("operatorId", operator).load(checkpoint)
    return state.select(
        F.col("value")[key].alias(key),
        F.col("value.min").alias("spell_start"),
        F.col("value.max").alias("spell_end"),
        F.col("value.count").alias("events"),
        F.col("value.sum").alias("amount"),
    )
