"""Folders of Parquet files that were written whole."""

from __future__ import annotations

from pyspark.sql import SparkSession


def folder_names(spark: SparkSession, location: str) -> dict[str, bool]:
    """The folders in ``location``, each with whether its writing ended (it holds ``_SUCCESS``); none if it doesn't exist."""
    path_of = spark._jvm.org.apache.hadoop.fs.Path
    path = path_of(location)
    files = path.getFileSystem(spark._jsc.hadoopConfiguration())
    if not files.exists(path):
        return {}
    found = [status.getPath() for status in files.listStatus(path) if status.isDirectory()]
    return {folder.getName(): files.exists(path_of(folder, "_SUCCESS")) for folder in found}
