"""Intermediate tables that cut lineage, written to the cluster's shared checkpoint folder."""

from __future__ import annotations

import atexit
import uuid

from pyspark.sql import DataFrame, SparkSession

from pricelens.sources.tables import shared_checkpoint_folder


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` as a Parquet table in the shared checkpoint folder and read it back.

    Later stages then read the same rows however often a task is retried, and a lost executor costs
    no recomputation of what came before. The table is deleted when this Python process ends.
    """
    spark = df.sparkSession
    path = own_folder(spark)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def own_folder(spark: SparkSession) -> str:
    """A new path in the shared checkpoint folder, which is deleted when this Python process ends."""
    path = f"{shared_checkpoint_folder(spark)}/stored-{uuid.uuid4().hex}"
    atexit.register(_delete_own, spark, path)
    return path


def _delete_own(spark: SparkSession, path: str) -> None:
    """Delete a table that this process wrote, if its session is still there."""
    if spark.sparkContext._jsc is None:
        return
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(hadoop_path, True)
