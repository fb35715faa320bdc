"""Cross-panel views of the 12-month headline rate: rankings, spread and quantiles per month.

A month is one group holding every panel, so its size grows with the number of panels. Exact
ranks and medians therefore use the range-partitioned ranking of ``operators.ranking`` (no month
lands whole in one task); approximate quantiles use mergeable sketches with map-side combine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelens.functions.columns import rounded
from pricelens.operators.ranking import rank_within
from pricelens.plans.headline import headline_with_c12

QUANTILES = (0.1, 0.25, 0.5, 0.75, 0.9)
# Sketch accuracy: the rank error is at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def headline_c12_rows(observations: DataFrame) -> DataFrame:
    return headline_with_c12(observations).where(F.col("c12").isNotNull()).select(
        "panel_id", "period", "c12"
    )


def panel_ranking(observations: DataFrame) -> DataFrame:
    """Panels ranked by 12-month headline rate in every month (ties by panel id)."""
    ranked = rank_within(
        headline_c12_rows(observations),
        "period",
        [rounded("c12").desc(), F.col("panel_id").asc()],
        group_size="n_panels",
    )
    return ranked.select("period", F.col("rank").cast("int").alias("rank"), "panel_id", "c12", "n_panels")


def regional_c12_median(observations: DataFrame) -> DataFrame:
    """Exact minimum, median and maximum of the 12-month headline rate across panels per month."""
    rows = headline_c12_rows(observations)
    ranked = rank_within(rows, "period", [F.col("c12").asc(), F.col("panel_id").asc()])
    n = F.col("group_size")
    middle = (F.col("rank") == F.floor((n + 1) / 2)) | (F.col("rank") == F.floor(n / 2) + 1)
    return ranked.groupBy("period").agg(
        F.max("group_size").alias("n_panels"),
        F.min("c12").alias("min_c12"),
        F.avg(F.when(middle, F.col("c12"))).alias("median_c12"),
        F.max("c12").alias("max_c12"),
    )


def regional_c12_quantiles_approx(
    observations: DataFrame, accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """Approximate quantiles of the 12-month headline rate across panels per month."""
    rows = headline_c12_rows(observations)
    sketch = rows.groupBy("period").agg(
        F.percentile_approx("c12", list(QUANTILES), accuracy).alias("_values"),
        F.count(F.lit(1)).alias("n_panels"),
    )
    qs = F.array(*[F.lit(q) for q in QUANTILES])
    return sketch.select(
        "period",
        F.inline(F.arrays_zip(qs.alias("q"), F.col("_values").alias("value"))),
        "n_panels",
    ).select("period", "q", "value", "n_panels")
