"""Exact ranks within groups that may be arbitrarily large.

``row_number().over(Window.partitionBy(group))`` sends a whole group to one task. Ranking all
panels of a month is such a case: the number of panels grows with the data, and one month is one
group. Here the rows are range-partitioned on (group, order), which splits a large group over many
tasks, each task sorts and numbers its own contiguous slice, and a small table of per-slice counts
turns the local numbers into exact ranks. The order must be total (end it with a unique column), so the
result is deterministic and survives task retries. Groups themselves should be few (months).
Building the result runs one job (the numbered slices are checkpointed).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricelens.sources.tables import shared_checkpoint_folder


def rank_within(
    df: DataFrame,
    group: str,
    order: Sequence[Column],
    rank: str = "rank",
    group_size: str = "group_size",
) -> DataFrame:
    """Add ``rank`` (1..n without gaps within each group, in ``order``) and ``group_size`` (n)."""
    shared_checkpoint_folder(df.sparkSession)
    keys = [F.col(group).asc(), *order]
    # Each range slice is sorted in place and its rows numbered in that order; the numbers are
    # written to the shared checkpoint folder, so the counts and the final join read the same
    # numbers and a retried task cannot renumber them.
    numbered = (
        df.repartitionByRange(*keys)
        .sortWithinPartitions(*keys)
        .withColumn("_id", F.monotonically_increasing_id())
        .checkpoint()
    )
    local = numbered.withColumn("_slice", F.shiftright("_id", 33)).withColumn(
        "_local", F.col("_id") - F.shiftleft(F.col("_slice"), 33) + F.lit(1)
    )
    counts = local.groupBy(group, "_slice").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_local").alias("_first_local")
    )
    offsets = counts.select(
        group,
        "_slice",
        F.coalesce(
            F.sum("_n").over(
                Window.partitionBy(group)
                .orderBy("_slice")
                .rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ).alias("_before"),
        "_first_local",
        F.sum("_n").over(Window.partitionBy(group)).alias(group_size),
    )
    ranked = local.join(offsets, [group, "_slice"])
    position = F.col("_before") + F.col("_local") - F.col("_first_local") + F.lit(1)
    return ranked.withColumn(rank, position.cast("long")).drop(
        "_id", "_slice", "_local", "_before", "_first_local"
    )
