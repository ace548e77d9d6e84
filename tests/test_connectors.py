"""Source and sink options, file clean-up and the continuous trigger."""

from __future__ import annotations

import os

import pytest
from tillflow.sources.topics import is_kafka, kafka_options
from tillflow.streaming.runner import start


def test_kafka_options():
    opts = kafka_options("kafka://b1:9092,b2:9092", "invoices", max_per_trigger=1000, min_partitions=64)
    assert opts == {
        "kafka.bootstrap.servers": "b1:9092,b2:9092",
        "subscribe": "invoices",
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": "1000",
        "minPartitions": "64",
    }
    assert kafka_options("kafka://b:9092", "t", bounded=True)["endingOffsets"] == "latest"
    assert is_kafka("kafka://b:9092") and not is_kafka("/data/topic")
    with pytest.raises(ValueError):
        kafka_options("kafka://b:9092", None)


def test_continuous_trigger_runs(spark, workdir):
    stream = spark.readStream.format("rate").option("rowsPerSecond", "5").load()
    q = start(stream.selectExpr("value").writeStream.format("memory").queryName("continuous_test"), f"{workdir}/ckpt", trigger=("continuous", "1 second"))
    try:
        q.awaitTermination(4)
        assert q.isActive and q.exception() is None
    finally:
        q.stop()


def test_wait_any_stops_the_rest_and_raises(spark, workdir):
    from tillflow.streaming.runner import wait_any

    good = spark.readStream.format("rate").option("rowsPerSecond", "1").load()
    keep_running = start(good.writeStream.format("memory").queryName("runs_on"), f"{workdir}/c1")

    def fail(batch, batch_id):
        raise RuntimeError("made-up failure for the test")

    failing = start(good.writeStream.foreachBatch(fail), f"{workdir}/c2")
    with pytest.raises(Exception):
        wait_any([keep_running, failing], timeout_s=60)
    assert not keep_running.isActive and not failing.isActive


def test_shared_dir_requires_the_setting_on_a_cluster(spark):
    from types import SimpleNamespace

    from tillflow.session import new_run_dir, shared_dir
    from tillflow.streaming.runner import trigger_options

    # A stand-in for a cluster session without spark.checkpoint.dir.
    cluster = SimpleNamespace(
        conf=SimpleNamespace(get=lambda key, default=None: default),
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError):
        shared_dir(cluster)
    assert new_run_dir(spark, "x").startswith(shared_dir(spark) + "/x-")
    assert trigger_options("once") == {"once": True}
