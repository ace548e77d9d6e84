"""Deduplication: keep one row of each set of copies.

Batch input ranks each set of copies with a window over the key, ordered by
the tie-break columns: one shuffle by key and one sort, with nothing done on
the map side, which suits data where copies are rare and far apart (a map-side
combine would sort every partition to remove almost nothing). Streaming input
keeps the keys seen in the query's state, and forgets them by the clock: how
late a record comes never decides whether it passes.
"""

from __future__ import annotations

import sys
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StatefulProcessor

from tillflow._shipping import ship_by_value
from tillflow.session import keep_state_in_rocksdb

ship_by_value(sys.modules[__name__])

CLOCK = "_read_at"
NEW = "_new"


def first_per_key(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """Per distinct ``keys``, the row that is smallest in ``order`` (compared column by column).

    All other columns of ``df`` come from that row. Null keys form their own
    group; filter them out first where they should not. Spark plans the
    ``row_number() = 1`` filter as a group limit applied in each partition
    before the shuffle, so even a key with a large share of the rows sends at
    most one row per partition.
    """
    rest = [c for c in df.columns if c not in keys and c not in order]
    ranked = df.withColumn("_rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order)))
    return ranked.filter(F.col("_rank") == 1).select(*keys, *order, *rest)


def drop_redeliveries(df: DataFrame, keys: list[str], within: str) -> DataFrame:
    """Streaming: pass one copy of each key, and remember the key for ``within`` of clock time at least.

    Rows carry the time at which their batch was read, and the watermark runs
    on that, so keys are forgotten by the clock while no row is ever too late:
    one that was not seen before passes however old it is. Of copies in one
    micro-batch any may pass; ``first_seen`` keeps the first.
    """
    clocked = df.withColumn(CLOCK, F.current_timestamp()).withWatermark(CLOCK, within)
    return clocked.dropDuplicatesWithinWatermark(keys).drop(CLOCK)


def deduplicate(df: DataFrame, keys: list[str], within: str | None = None) -> DataFrame:
    """Ignore records delivered again: by ``keys`` for all time, or for ``within`` of clock time."""
    return df.dropDuplicates(keys) if within is None else drop_redeliveries(df, keys, within)


def mark_new_keys(df: DataFrame, keys: list[str], remember: timedelta | None = None) -> DataFrame:
    """Streaming: all rows of ``df``, and for each key not seen before one more row that holds nothing but the key.

    ``first_seen`` takes each micro-batch of it. Only keys lie in the query's
    state, for all time or for ``remember`` of clock time at least, so a
    micro-batch costs what its own rows cost, however many keys were seen
    before it. No row is too late to be new.
    """
    keep_state_in_rocksdb(df.sparkSession)
    new = deduplicate(df.select(*keys), keys, remember and f"{remember.total_seconds()} seconds")
    return df.withColumn(NEW, F.lit(False)).unionByName(new.withColumn(NEW, F.lit(True)), allowMissingColumns=True)


def first_seen(batch: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """Of a micro-batch of ``mark_new_keys``, the row smallest in ``order`` of each new key."""
    in_order = Window.partitionBy(*keys).orderBy(F.col(NEW).desc(), *order)
    return batch.withColumn("_first", F.lag(NEW).over(in_order)).filter("_first").drop("_first", NEW)


class FirstArrival(StatefulProcessor):
    """Pass the first row of a key, with its time as a timestamp; forget the key ``remember_ms`` of stream time later."""

    def __init__(self, time: str, order: list[str], remember_ms: int):
        self.time, self.order, self.remember_ms = time, [time, *order], remember_ms

    def init(self, handle):
        self.handle = handle
        self.seen = handle.getValueState("seen", "seen boolean")

    def handleInputRows(self, key, rows, timerValues):
        if None in tuple(key) or self.seen.exists():
            return
        first = min(rows, key=lambda row: [row[c] for c in self.order]).asDict()
        micros = first[self.time]
        self.seen.update((True,))
        self.handle.registerTimer(micros // 1000 + self.remember_ms)
        first[self.time] = datetime(1970, 1, 1, tzinfo=timezone.utc) + timedelta(microseconds=micros)
        del first[CLOCK]
        yield Row(**first)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo):
        self.seen.clear()
        return iter(())

    def close(self):
        pass


def first_arrivals(df: DataFrame, keys: list[str], time: str, order: list[str], remember: timedelta, lag: str) -> DataFrame:
    """Streaming: each key's first row by ``time`` and ``order``, for steps that follow the same ``time``.

    The clock is ``time`` itself: keys are forgotten after ``remember`` of it,
    and rows that lag more than ``lag`` behind it are left out. Rows with a
    null key only move it on. Apart from ``time`` no column may be a timestamp.
    """
    plain = df.withColumn(CLOCK, F.col(time)).withColumn(time, F.unix_micros(time)).withWatermark(CLOCK, lag)
    schema = T.StructType([df.schema[c] for c in df.columns])
    keep_state_in_rocksdb(df.sparkSession)
    step = FirstArrival(time, order, int(remember.total_seconds() * 1000))
    return plain.groupBy(*keys).transformWithState(step, schema, "append", "EventTime", eventTimeColumnName=time)
