"""Observations stored in buckets by panel, which Spark reads without shuffling them.

Every report is keyed by the panel, so over this table none of them has to move the observations again.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

BUCKETED_BY = "panel_id"


def write_observations(observations: DataFrame, location: str) -> None:
    """Store observations in as many buckets as the session has shuffle partitions, one file each."""
    spark = observations.sparkSession
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    with _table_name(spark) as name:
        (
            observations.repartition(buckets, BUCKETED_BY)
            .write.bucketBy(buckets, BUCKETED_BY).sortBy(BUCKETED_BY, "series_id", "period")
            .option("path", location).saveAsTable(name)
        )


@contextmanager
def stored_observations(spark: SparkSession, location: str, buckets: int | None = None) -> Iterator[DataFrame]:
    """The observations stored at ``location``, for use inside the ``with`` block.

    ``buckets`` is what the session that wrote them had as ``spark.sql.shuffle.partitions``; the present one's
    by default. The table is in the session's catalog meanwhile, as files alone don't tell how they are bucketed.
    """
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in spark.read.parquet(location).schema)
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    with _table_name(spark) as name:
        place = location.replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(
            f"CREATE TABLE {name} ({columns}) USING parquet "
            f"CLUSTERED BY ({BUCKETED_BY}) INTO {buckets} BUCKETS LOCATION '{place}'"
        )
        yield spark.table(name)


@contextmanager
def _table_name(spark: SparkSession) -> Iterator[str]:
    """A new table name, which is free again afterwards; the files of an external table stay."""
    name = f"pricelens_observations_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
