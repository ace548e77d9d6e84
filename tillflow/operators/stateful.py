"""Stateful aggregation with the caller's own state and cleanup rule."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

TIMEOUTS = {
    None: GroupStateTimeout.NoTimeout,
    "event": GroupStateTimeout.EventTimeTimeout,
    "processing": GroupStateTimeout.ProcessingTimeTimeout,
}

StepFunction = Callable[[tuple, Iterator[pd.DataFrame], GroupState], Iterator[pd.DataFrame]]


def stateful_agg(
    df: DataFrame,
    keys: list[str],
    step: StepFunction,
    output_schema: str,
    state_schema: str,
    timeout: str | None = None,
    mode: str = "update",
) -> DataFrame:
    """Run ``step`` per key and micro-batch with state kept between batches.

    ``step(key, batches, state)`` receives the key's new rows as pandas batches
    and its ``GroupState``; it updates or removes the state, may set a timeout
    (event time needs a watermark on ``df``, processing time a trigger
    interval), and yields output rows. When the timeout fires the step is
    called with no rows and ``state.hasTimedOut`` set, which is where the
    caller's cleanup rule emits and drops the key's state.
    """
    if timeout not in TIMEOUTS:
        raise ValueError(f"timeout must be one of {sorted(k for k in TIMEOUTS if k)} or None")
    return df.groupBy(*keys).applyInPandasWithState(
        step,
        outputStructType=output_schema,
        stateStructType=state_schema,
        outputMode=mode,
        timeoutConf=TIMEOUTS[timeout],
    )
