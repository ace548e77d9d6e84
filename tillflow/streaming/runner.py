"""Starting, waiting on and stopping streaming queries.

Triggers are given as plain values:

* ``None``: the default; a batch starts as soon as the last one ends and input exists.
* ``"available_now"``: drain what is available, in as many batches as limits allow, then stop.
* ``"once"``: one batch, then stop (deprecated in Spark; ignores per-trigger limits).
* ``"1 minute"`` and other interval strings: fixed cadence; after an overrun the next batch starts at once.
* ``("continuous", "1 second")``: continuous processing of stateless queries, with the
  given checkpoint interval; Kafka and rate sources only.

Every query gets its own checkpoint folder, which holds its read position and
state; restarting on the same folder resumes without loss or repeats.
"""

from __future__ import annotations

from collections.abc import Iterable
from contextlib import contextmanager
from typing import Union

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

Trigger = Union[None, str, tuple]


def trigger_options(trigger: Trigger) -> dict:
    """Keyword arguments of ``DataStreamWriter.trigger`` for a trigger value."""
    if trigger is None:
        return {}
    if trigger == "available_now":
        return {"availableNow": True}
    if trigger == "once":
        return {"once": True}
    if isinstance(trigger, tuple) and len(trigger) == 2 and trigger[0] == "continuous":
        return {"continuous": trigger[1]}
    if isinstance(trigger, str):
        return {"processingTime": trigger}
    raise ValueError(f"unknown trigger: {trigger!r}")


def start(
    writer: DataStreamWriter,
    checkpoint: str,
    mode: str = "append",
    trigger: Trigger = None,
    name: str | None = None,
    path: str | None = None,
) -> StreamingQuery:
    """Start a configured writer with its checkpoint, output mode, trigger and optional name."""
    writer = writer.option("checkpointLocation", checkpoint).outputMode(mode)
    options = trigger_options(trigger)
    if options:
        writer = writer.trigger(**options)
    if name:
        writer = writer.queryName(name)
    return writer.start(path) if path else writer.start()


@contextmanager
def state_width(spark: SparkSession, partitions: int | None):
    """Within the block, new streaming queries get ``partitions`` shuffle (and state) partitions.

    A stateful query's shuffle width is fixed by its first start and kept in
    its checkpoint; restarts ignore the setting. The session value is
    restored on leaving the block.
    """
    if partitions is None:
        yield
        return
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    spark.conf.set(key, str(partitions))
    try:
        yield
    finally:
        spark.conf.set(key, before)


def wait_any(queries: Iterable[StreamingQuery], timeout_s: float | None = None, poll_s: float = 0.5) -> None:
    """Block until any of ``queries`` ends; then stop the others, and raise the error if one failed.

    Only the given queries are watched, not every query of the session.
    """
    import time

    queries = list(queries)
    deadline = None if timeout_s is None else time.monotonic() + timeout_s
    try:
        while all(q.isActive for q in queries):
            if deadline is not None and time.monotonic() > deadline:
                raise TimeoutError(f"no query ended within {timeout_s} s")
            try:
                queries[0].awaitTermination(poll_s)
            except Exception:
                break
    finally:
        stop_all(queries)
    failed = [q for q in queries if q.exception() is not None]
    if failed:
        raise failed[0].exception()


def stop_all(queries: Iterable[StreamingQuery]) -> None:
    """Stop every still-active query, each after its current batch."""
    for q in queries:
        if q.isActive:
            q.stop()


def finish(queries: Iterable[StreamingQuery]) -> None:
    """Let chained continuing queries, given in the order of the chain, work off what their sources hold; then stop them.

    When one fails, the others are stopped as well and its error is raised.
    """
    queries = list(queries)
    try:
        for q in queries:
            q.processAllAvailable()
    finally:
        stop_all(queries)


def supervise(queries: Iterable[StreamingQuery], timeout_s: float | None = None, poll_s: float = 1.0) -> None:
    """Wait on all queries until each has ended; when one fails, stop the rest and raise its error.

    Draining triggers end on their own; continuing ones run until stopped
    from elsewhere, or until ``timeout_s`` passes, after which all are stopped.
    """
    import time

    queries = list(queries)
    deadline = None if timeout_s is None else time.monotonic() + timeout_s
    while True:
        ended = not any(q.isActive for q in queries)  # before the check for errors, which then sees them all
        for q in queries:
            if not q.isActive and q.exception() is not None:
                stop_all(queries)
                raise q.exception()
        if ended:
            return
        if deadline is not None and time.monotonic() > deadline:
            stop_all(queries)
            raise TimeoutError(f"queries still running after {timeout_s} s")
        active = next(q for q in queries if q.isActive)
        try:
            active.awaitTermination(poll_s)
        except Exception:
            continue  # a failed query is handled by the check at the top of the loop
