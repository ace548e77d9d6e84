"""Cut a plan's lineage through the folder that the whole cluster shares."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillflow.session import shared_dir


def cut(df: DataFrame) -> DataFrame:
    """Write ``df`` once below the shared folder and continue from the written rows."""
    spark = df.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(shared_dir(spark))
    return df.checkpoint()
