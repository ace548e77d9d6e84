"""Topic sources: a Kafka topic, or a folder of Parquet files holding Kafka's record columns.

A location of the form ``kafka://host1:9092,host2:9092`` subscribes to a live
topic through Spark's Kafka source. Any other location is a path: a folder of
Parquet files (or one Parquet file) whose rows have the columns of
``tillflow.schemas.TOPIC_RECORD``. Both give the same DataFrame columns, so
every job runs unchanged on either; folders are how jobs are chained and
tested where no broker is available.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillflow.schemas import TOPIC_RECORD

KAFKA_SCHEME = "kafka://"


def is_kafka(location: str) -> bool:
    """Whether a location names Kafka brokers rather than a folder."""
    return location.startswith(KAFKA_SCHEME)


def _servers(location: str) -> str:
    return location[len(KAFKA_SCHEME) :].rstrip("/")


def is_file(spark: SparkSession, location: str) -> bool:
    """Whether ``location`` is one file (not a folder), on whatever file system it lives."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(location)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(path) and fs.getFileStatus(path).isFile()


def folder_and_filter(spark: SparkSession, location: str) -> tuple[str, str | None]:
    """A file stream needs a folder; a single file becomes its folder plus a name filter."""
    if is_file(spark, location):
        folder, name = location.rstrip("/").rsplit("/", 1) if "/" in location else (".", location)
        return folder or "/", name
    return location, None


def kafka_options(
    location: str,
    topic: str | None,
    starting_offsets: str = "earliest",
    max_per_trigger: int | None = None,
    min_partitions: int | None = None,
    bounded: bool = False,
) -> dict[str, str]:
    """Options for Spark's Kafka source subscribing to ``topic`` at the brokers of ``location``."""
    if not topic:
        raise ValueError("a Kafka location needs a topic")
    options = {
        "kafka.bootstrap.servers": _servers(location),
        "subscribe": topic,
        "startingOffsets": starting_offsets,
    }
    if bounded:
        options["endingOffsets"] = "latest"
    if max_per_trigger:
        options["maxOffsetsPerTrigger"] = str(max_per_trigger)
    if min_partitions:
        options["minPartitions"] = str(min_partitions)
    return options


def read_topic(
    spark: SparkSession,
    location: str,
    topic: str | None = None,
    starting_offsets: str = "earliest",
    max_per_trigger: int | None = None,
    min_partitions: int | None = None,
) -> DataFrame:
    """Stream a topic's records from the start (``earliest``), or from a Kafka position.

    A checkpoint overrides the starting position on restart. ``max_per_trigger``
    caps each micro-batch: offsets for Kafka, files for a folder.
    ``min_partitions`` asks Kafka for more tasks than topic partitions.
    """
    if is_kafka(location):
        options = kafka_options(location, topic, starting_offsets, max_per_trigger, min_partitions)
        return spark.readStream.format("kafka").options(**options).load()
    folder, name_filter = folder_and_filter(spark, location)
    reader = spark.readStream.schema(TOPIC_RECORD)
    if name_filter:
        reader = reader.option("pathGlobFilter", name_filter)
    if max_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_per_trigger))
    return reader.parquet(folder)


def create_topic(spark: SparkSession, location: str) -> None:
    """Make sure that a topic kept as a folder can be read before its first record is written; brokers do this themselves."""
    if not is_kafka(location):
        spark.createDataFrame([], TOPIC_RECORD).write.mode("append").parquet(location)


def topic_table(spark: SparkSession, location: str, topic: str | None = None) -> DataFrame:
    """A whole topic read once as a bounded table, from the earliest to the latest offsets."""
    if is_kafka(location):
        return spark.read.format("kafka").options(**kafka_options(location, topic, bounded=True)).load()
    folder, name_filter = folder_and_filter(spark, location)
    reader = spark.read.schema(TOPIC_RECORD)
    if name_filter:
        reader = reader.option("pathGlobFilter", name_filter)
    return reader.parquet(folder)
