"""Readers for the landed tables.

The landed feeds are Parquet tables named after their content (``series_fetches``,
``cube_fetches``, ``series_catalog``, ``rate_targets``) under one folder. Readers only declare the
scan; Catalyst pushes column selections and filters into the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SERIES_FETCHES = "series_fetches"
CUBE_FETCHES = "cube_fetches"
SERIES_CATALOG = "series_catalog"
RATE_TARGETS = "rate_targets"

SERIES_FETCH_COLUMNS = (
    "fetch_id", "panel_id", "code", "fetched_at", "landed_at", "http_status", "body",
)
SERIES_FETCH_SCHEMA = (
    "fetch_id bigint, panel_id string, code int, fetched_at timestamp, landed_at timestamp, "
    "http_status int, body string"
)
CUBE_FETCH_SCHEMA = (
    "fetch_id bigint, panel_id string, table_code int, periods string, fetched_at timestamp, "
    "landed_at timestamp, http_status int, body string"
)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def read_series_fetches(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, SERIES_FETCHES)


def read_cube_fetches(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, CUBE_FETCHES)


def read_catalog(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, SERIES_CATALOG).select(
        "series_id", "code", "family", "ordinal", "description"
    )


def read_targets(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, RATE_TARGETS).select(
        F.col("target_year").alias("year"), "target", "tolerance"
    )


def shared_checkpoint_folder(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, from ``spark.checkpoint.dir``.

    ``DataFrame.checkpoint`` writes there; the SparkContext is pointed at the configured folder
    when it has none yet. Without a configured folder the jobs that cut lineage cannot run.
    """
    sc = spark.sparkContext
    folder = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        raise RuntimeError("spark.checkpoint.dir is not set; this job writes intermediates there")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")
