"""Per-key state with timers: results that fall due while their key stays silent.

Both operators follow the record time of a stream. A timer fires once that
time has passed it, whatever record brings the time forward, and the key's
state is dropped with it. Rows of one key are taken in the order of their time
within a micro-batch, so how the stream is cut into batches does not matter.
"""

from __future__ import annotations

import sys
from datetime import timedelta
from itertools import groupby
from operator import itemgetter

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor

from tillflow._shipping import ship_by_value
from tillflow.operators.dedup import NEW
from tillflow.session import keep_state_in_rocksdb

ship_by_value(sys.modules[__name__])

TIME = "_time"


def _micros(span: timedelta) -> int:
    return span // timedelta(microseconds=1)


class Silence(StatefulProcessor):
    """Report every pause of a key that is longer than ``gap`` microseconds."""

    def __init__(self, names: list[str], gap: int):
        self.names, self.gap = names, gap

    def init(self, handle):
        self.handle = handle
        self.key = handle.getValueState("key", "last long, records long")

    def _alert(self, key, last, records):
        return Row(**dict(zip(self.names, key)), last=last, records=records)

    def _timer(self, last):
        return (last + self.gap) // 1000 + 1  # the first millisecond at which the pause is too long

    def handleInputRows(self, key, rows, timerValues):
        if None in tuple(key):
            return
        last, records = self.key.get() if self.key.exists() else (None, 0)
        if last is not None:
            self.handle.deleteTimer(self._timer(last))
        for at in sorted(row["micros"] for row in rows):
            if last is not None and at - last > self.gap:
                yield self._alert(key, last, records)
                records = 0
            last, records = at if last is None else max(at, last), records + 1
        self.key.update((last, records))
        self.handle.registerTimer(self._timer(last))

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo):
        if self.key.exists():
            yield self._alert(key, *self.key.get())
            self.key.clear()

    def close(self):
        pass


def silences(df: DataFrame, keys: list[str], time: str, gap: timedelta, lag: str = "0 seconds") -> DataFrame:
    """Streaming: (keys, last, alert_at, records) for each pause of a key longer than ``gap``.

    ``last`` is the time of the last row before the pause, ``records`` counts
    the key's rows since its pause before. A pause is reported as soon as the
    time of the stream, less ``lag``, shows it; rows with a null in their keys
    only move that time on. ``lag`` is how far rows may come out of order
    between micro-batches; what lags further is left out.
    """
    types = "".join(f"{c} {df.schema[c].dataType.simpleString()}, " for c in keys)
    timed = df.select(*keys, F.unix_micros(time).alias("micros"), F.col(time).alias(TIME)).withWatermark(TIME, lag)
    keep_state_in_rocksdb(df.sparkSession)
    found = timed.groupBy(*keys).transformWithState(Silence(keys, _micros(gap)), f"{types}last long, records long", "append", "EventTime")
    return found.select(
        *keys, F.timestamp_micros("last").alias("last"), F.timestamp_micros(F.col("last") + _micros(gap)).alias("alert_at"), "records"
    )


DIGEST = "opened long, events long, total double"
GROUPS = 1024


class Digest(StatefulProcessor):
    """Gather each key's new events for ``span`` microseconds from the first one on, then send them as one.

    Many keys share a group of state and its timer, since every group and
    every call for state costs far more than a row.
    """

    def __init__(self, name: str, span: int):
        self.name, self.span = name, span

    def init(self, handle):
        self.handle = handle
        self.open = handle.getMapState("digests", "name string", DIGEST)

    def _sent(self, name, digest):
        return Row(**{self.name: name}, opened=digest[0], events=digest[1], total=digest[2])

    def _timer(self, opened):
        return -(-(opened + self.span) // 1000)

    def handleInputRows(self, key, rows, timerValues):
        first, new = {}, set()
        for row in rows:
            event, at = (row[self.name], row["id"]), row["micros"]
            if event[0] is None:
                continue
            if row[NEW]:
                new.add(event)
            elif event not in first or at < first[event][0]:
                first[event] = (at, row["value"])
        opened = []
        for name, events in groupby(sorted((name, first[name, id][0], id) for name, id in new), itemgetter(0)):
            digest = before = self.open.getValue((name,))
            for _, at, id in events:
                if digest is not None and at >= digest[0] + self.span:
                    yield self._sent(name, digest)
                    digest = None
                start, count, total = digest or (at, 0, None)
                value = first[name, id][1]
                digest = (start, count + 1, total if value is None else value + (total or 0.0))
            self.open.updateValue((name,), digest)
            if before is None or before[0] != digest[0]:
                opened.append(digest[0])
        if opened:
            self.handle.registerTimer(self._timer(min(opened)))

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo):
        waiting = []
        for (name,), digest in list(self.open.iterator()):
            if self._timer(digest[0]) <= timerValues.getCurrentWatermarkInMs():
                yield self._sent(name, digest)
                self.open.removeKey((name,))
            else:
                waiting.append(digest[0])
        if waiting:
            self.handle.registerTimer(self._timer(min(waiting)))

    def close(self):
        pass


def digests(df: DataFrame, key: str, id: str, time: str, value: str, span: timedelta, remember: timedelta, lag: str = "0 seconds") -> DataFrame:
    """Streaming: (key, opened, events, total) once for each ``span`` that the first event of a key opens.

    An event belongs to the open digest of its key if it comes less than
    ``span`` after the digest was opened, else it opens the next one. Events
    of one ``id`` count once; ids are remembered for ``remember`` at least, and
    only what lags further behind is left out. ``total`` adds up ``value``
    without its nulls. Digests are sent when the time of the stream, less
    ``lag``, reaches their end; ``open_digests`` gives the others.
    """
    # Spark keeps ids for as long as the watermark is delayed. Times moved ahead by that delay, less the lag, leave the watermark itself at the lag.
    ahead = F.col(time) + F.lit(remember) - F.expr(f"INTERVAL '{lag}'")
    timed = df.select(
        key, F.col(id).alias("id"), F.unix_micros(time).alias("micros"), F.col(value).cast("double").alias("value"), ahead.alias(TIME)
    ).withWatermark(TIME, f"{remember.total_seconds()} seconds")
    new = timed.select(key, "id", TIME).dropDuplicatesWithinWatermark([key, "id"])
    marked = timed.withColumn(NEW, F.lit(False)).unionByName(new.withColumn(NEW, F.lit(True)), allowMissingColumns=True)
    keep_state_in_rocksdb(df.sparkSession)
    groups = marked.withColumn("_group", F.pmod(F.xxhash64(key), F.lit(GROUPS))).groupBy("_group")
    sent = groups.transformWithState(Digest(key, _micros(span)), f"{key} string, {DIGEST}", "append", "EventTime")
    return sent.withColumn("opened", F.timestamp_micros("opened"))


def open_digests(spark: SparkSession, checkpoint: str, key: str) -> DataFrame:
    """Digests not yet sent by a stopped query of ``digests``, read from its checkpoint."""
    state = spark.read.format("statestore").option("stateVarName", "digests").load(checkpoint)
    state = state.select(F.col("user_map_key.name").alias(key), "user_map_value.*")
    return state.withColumn("opened", F.timestamp_micros("opened"))
