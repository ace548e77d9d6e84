"""Session construction and the shared scratch location for state and lineage cuts."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
TEXT_BATCH = "4m"

# Settings every job wants: adaptive execution for runtime re-planning and skew
# splitting, UTC so that epoch milliseconds map to calendar days the same way
# everywhere, and Arrow for the few Pandas UDFs.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    STATE_STORE: (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str = "tillflow",
    master: str | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create or reuse a session with the library's defaults; ``conf`` overrides them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def keep_state_in_rocksdb(spark: SparkSession) -> None:
    """Set the session's state store for new queries, where another builder left Spark's default: timers need RocksDB."""
    spark.conf.set(STATE_STORE, DEFAULT_CONF[STATE_STORE])


def bound_text_batches(spark: SparkSession) -> None:
    """Hand texts to Python in batches of a few megabytes, unless the session has a limit of its own.

    By default only rows are counted, 10,000 to a batch, so that the buffers on both
    sides grow with the texts' length. Executors seldom give such memory back.
    """
    if spark.conf.get(BATCH_BYTES, None) is None:
        spark.conf.set(BATCH_BYTES, TEXT_BATCH)


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Streaming checkpoints, staged tables and written lineage cuts go below it,
    so that every executor and a restarted driver see the same files. A
    session running on one machine (``local`` master) without the setting gets
    a fresh temporary folder, recorded on the session; on a cluster the
    setting is required, since no machine-local folder is shared.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        import tempfile

        root = tempfile.mkdtemp(prefix="tillflow-")
        spark.sparkContext.setCheckpointDir(root)
        spark.conf.set("spark.checkpoint.dir", root)
        return root
    raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder shared by the cluster")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder below the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"
