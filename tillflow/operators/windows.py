"""Event-time windows and bounded state."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.functions.times import utc_time


def event_time_millis(col: Column | str) -> Column:
    """A UTC timestamp from epoch milliseconds."""
    return utc_time(col)


def bounded_state(df: DataFrame, time_col: str, delay: str) -> DataFrame:
    """Declare how late rows may come: state older than the watermark expires, later rows drop."""
    return df.withWatermark(time_col, delay)


def window_agg(
    df: DataFrame,
    time_col: str,
    size: str,
    aggs: list[Column],
    keys: list[str] | None = None,
    slide: str | None = None,
) -> DataFrame:
    """Aggregate per event-time window and key: tumbling, or sliding when ``slide`` is given.

    Windows start at whole multiples of the slide (or size) since the epoch.
    The output has ``window_start`` and ``window_end`` in front of the keys.
    """
    keys = list(keys or [])
    window = F.window(time_col, size, slide) if slide else F.window(time_col, size)
    grouped = df.groupBy(window.alias("_window"), *keys).agg(*aggs)
    names = [c for c in grouped.columns if c != "_window" and c not in keys]
    return grouped.select(
        F.col("_window.start").alias("window_start"),
        F.col("_window.end").alias("window_end"),
        *keys,
        *names,
    )


def windows_from_panes(panes: DataFrame, keys: list[str], aggs: list[Column], panes_per_window: int) -> DataFrame:
    """Sliding windows over rows already folded per pane (``pane_start``, ``pane_end``) and key.

    The windows slide by one pane; ``aggs`` combine the panes' columns.
    """
    size = F.unix_micros("pane_end") - F.unix_micros("pane_start")
    starts = F.transform(F.sequence(F.lit(0), F.lit(panes_per_window - 1)), lambda k: F.unix_micros("pane_start") - k * size)
    spread = panes.withColumn("_size", size * panes_per_window).withColumn("_start", F.explode(starts))
    combined = spread.groupBy("_start", "_size", *keys).agg(*aggs)
    names = [c for c in combined.columns if c not in ("_start", "_size", *keys)]
    ends = [F.timestamp_micros("_start").alias("window_start"), F.timestamp_micros(F.col("_start") + F.col("_size")).alias("window_end")]
    return combined.select(*ends, *keys, *names)
