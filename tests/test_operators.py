"""Generic operators on small made-up rows."""

from __future__ import annotations

import datetime as dt

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tillflow.operators.folds import count_by_value, reduce, reduce_by_key
from tillflow.operators.joins import TimeBound, join_streams
from tillflow.operators.rowwise import flat_map, flat_map_pandas, map_rows, map_rows_pandas, union_streams
from tillflow.operators.sequence import with_previous
from tillflow.operators.stateful import stateful_agg
from tillflow.operators.windows import window_agg
from tests.conftest import rows


@pytest.fixture
def events(spark):
    """Made-up events."""
    t = dt.datetime(2024, 1, 1, 0, 0)
    data = [
        (1, t, 10, "view", 1.0),
        (2, t + dt.timedelta(minutes=3), 10, "click", 2.0),
        (3, t + dt.timedelta(minutes=16), 11, "view", None),
        (4, t + dt.timedelta(minutes=20), None, "purchase", 5.0),
    ]
    return spark.createDataFrame(data, "event_id long, ts timestamp, user_id long, event_type string, value double")


def test_folds(events):
    assert rows(reduce(events, F.count(F.lit(1)).alias("n"), F.sum("value").alias("v"))) == [{"n": 4, "v": 8.0}]
    assert {r["event_type"]: r["count"] for r in rows(count_by_value(events, "event_type"))} == {"view": 2, "click": 1, "purchase": 1}
    by_user = {r["user_id"]: r["v"] for r in rows(reduce_by_key(events, ["user_id"], F.sum("value").alias("v")))}
    assert by_user == {10: 3.0, 11: None, None: 5.0}


def test_rowwise(spark, events):
    doubled = map_rows(events, "event_id", (F.col("value") * 2).alias("v2"))
    assert [r["v2"] for r in rows(doubled.orderBy("event_id"))] == [2.0, 4.0, None, 10.0]

    def add_one(batch: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"event_id": batch["event_id"], "next": batch["event_id"] + 1})

    assert sorted(r["next"] for r in rows(map_rows_pandas(events, add_one, "event_id long, next long"))) == [2, 3, 4, 5]
    split = flat_map(events, F.split("event_type", "i"), "piece", keep=["event_id"])
    assert split.filter("event_id = 2").count() == 2

    def repeat(batch: pd.DataFrame) -> pd.DataFrame:
        return pd.concat([batch[["event_id"]]] * 2)

    assert flat_map_pandas(events, repeat, "event_id long").count() == 8
    both = union_streams(events, events)
    assert both.count() == 8 and both.distinct().count() == 4


def test_tumbling_and_sliding_windows(events):
    tumbling = window_agg(events, "ts", "15 minutes", [F.count(F.lit(1)).alias("n")])
    assert sorted((r["window_start"].minute, r["n"]) for r in rows(tumbling)) == [(0, 2), (15, 2)]
    sliding = window_agg(events, "ts", "30 minutes", [F.count(F.lit(1)).alias("n")], slide="15 minutes")
    assert sum(r["n"] for r in rows(sliding)) == 8


def test_join_without_and_with_time_bound(spark):
    t = dt.datetime(2024, 1, 1, 12, 0)
    left = spark.createDataFrame([("a", t), ("a", t + dt.timedelta(minutes=4)), ("b", t)], "k string, lt timestamp")
    right = spark.createDataFrame(
        [("a", t + dt.timedelta(minutes=5)), ("a", t + dt.timedelta(minutes=9)), ("b", t - dt.timedelta(seconds=1))],
        "rk string, rt timestamp",
    )
    assert join_streams(left, right, [("k", "rk")]).count() == 5
    bounded = join_streams(left, right, [("k", "rk")], TimeBound("lt", "rt", upper_seconds=300))
    got = sorted((r["lt"].minute, r["rt"].minute) for r in rows(bounded))
    assert got == [(0, 5), (4, 5), (4, 9)]


def test_with_previous_across_buckets_and_null_keys(spark):
    data = [("a", 1, 10.0), ("a", 2, 5.0), ("a", 30, 7.0), (None, 1, 1.0), (None, 40, 2.0), ("b", 3, 1.0)]
    df = spark.createDataFrame(data, "k string, t long, v double")
    out = with_previous(df, "k", ["t"], F.floor(F.col("t") / 10), ["v"])
    got = {(r["k"], r["t"]): r["prev_v"] for r in rows(out)}
    assert got == {("a", 1): None, ("a", 2): 10.0, ("a", 30): 5.0, (None, 1): None, (None, 40): 1.0, ("b", 3): None}


def test_stateful_agg_keeps_running_state(spark, tmp_path):
    def step(key, batches, state):
        total = state.get[0] if state.exists else 0
        for batch in batches:
            total += int(batch["value"].sum())
        state.update((total,))
        yield pd.DataFrame({"k": [key[0]], "total": [total]})

    folder = tmp_path / "in"
    folder.mkdir()
    pd.DataFrame({"k": ["a", "a", "b"], "value": [1, 2, 3]}).to_parquet(folder / "part-0.parquet")
    stream = spark.readStream.schema("k string, value long").parquet(str(folder))
    out = stateful_agg(stream, ["k"], step, "k string, total long", "total long")
    q = out.writeStream.format("memory").queryName("stateful_test").outputMode("update").trigger(availableNow=True).option(
        "checkpointLocation", str(tmp_path / "ckpt")
    ).start()
    q.awaitTermination(120)
    assert {r["k"]: r["total"] for r in rows(spark.table("stateful_test"))} == {"a": 3, "b": 3}
    with pytest.raises(ValueError):
        stateful_agg(stream, ["k"], step, "k string", "x long", timeout="soon")


def test_deduplicate_and_bounded_state(spark, events, tmp_path):
    from tillflow.operators.dedup import deduplicate
    from tillflow.operators.windows import bounded_state

    doubled = union_streams(events, events)
    assert deduplicate(doubled, ["event_id"]).count() == 4
    folder = tmp_path / "ev"
    events.write.parquet(str(folder))
    stream = spark.readStream.schema(events.schema).parquet(str(folder))
    once = deduplicate(stream.unionByName(stream), ["event_id"], within="10 minutes")
    q = once.writeStream.format("memory").queryName("dedup_within").trigger(availableNow=True).option(
        "checkpointLocation", str(tmp_path / "ck")
    ).start()
    q.awaitTermination(120)
    assert sorted(r["event_id"] for r in rows(spark.table("dedup_within"))) == [1, 2, 3, 4]
    windows = window_agg(bounded_state(stream, "ts", "1 minute"), "ts", "15 minutes", [F.count(F.lit(1)).alias("n")])
    q = windows.writeStream.format("memory").queryName("closed_windows").outputMode("append").trigger(availableNow=True).option(
        "checkpointLocation", str(tmp_path / "ck2")
    ).start()
    q.awaitTermination(120)
    # Only the first window has closed: the watermark is a minute behind the latest event (00:20).
    assert [r["n"] for r in rows(spark.table("closed_windows"))] == [2]
