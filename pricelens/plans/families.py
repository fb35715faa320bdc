"""Classification and core reports: trends, snapshots and the headline-to-core gap.

A family panel is aligned on the months in which any of its series has a row, compounded per
series over those cells, then cut per metric to the latest panel months. All steps are keyed by
the panel and reuse the observations' ``panel_id`` layout.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricelens.functions.columns import band
from pricelens.operators.panel import (
    MEDIAN_SERIES,
    align_panel,
    panel_metrics,
    with_family_median,
    with_leader,
)
from pricelens.operators.series import trailing_compound, trailing_mean
from pricelens.plans.headline import HEADLINE, family_rows

CLASSIFICATION, CORE = "classification", "core"
METRICS = ("rate", "c12", "cyear")
MEDIAN_DESCRIPTION = "median of core measures"
TREND_KEY = ("panel_id", "metric", "series_id")


def _metric_rows(metrics: DataFrame) -> DataFrame:
    """Aligned cells in long form by metric (rate, c12, cyear), null cells dropped."""
    carried = [c for c in ("leader",) if c in metrics.columns]
    rows = metrics.select(
        "panel_id",
        "family",
        "series_id",
        "period",
        *carried,
        F.inline(
            F.array(
                F.struct(F.lit("rate").alias("metric"), F.col("value").alias("value")),
                F.struct(F.lit("c12").alias("metric"), F.col("c12").alias("value")),
                F.struct(F.lit("cyear").alias("metric"), F.col("cyear").alias("value")),
            )
        ),
    )
    return rows.where(F.col("value").isNotNull())


def _latest_months(rows: DataFrame, months: dict[str, int]) -> DataFrame:
    """Per panel, family and metric, rows in the latest panel months holding a value of that
    metric, with a 3-point average over each series' kept cells."""
    back = F.dense_rank().over(
        Window.partitionBy("panel_id", "family", "metric").orderBy(F.col("period").desc())
    )
    limit = F.lit(None).cast("int")
    for metric, n in months.items():
        limit = F.when(F.col("metric") == metric, F.lit(n)).otherwise(limit)
    kept = rows.withColumn("_back", back).where(F.col("_back") <= limit)
    return kept.withColumn("ma3", trailing_mean("value", 3, key=TREND_KEY)).drop("_back")


def classification_metrics(observations: DataFrame, catalog: DataFrame) -> DataFrame:
    """Aligned classification cells, compounded, with the family leader on every cell."""
    cls = family_rows(observations, CLASSIFICATION)
    return with_leader(panel_metrics(align_panel(cls)), catalog)


def classification_trends(observations: DataFrame, catalog: DataFrame, n: int = 36) -> DataFrame:
    metrics = classification_metrics(observations, catalog)
    rows = _latest_months(_metric_rows(metrics), dict.fromkeys(METRICS, n))
    return rows.select(
        "panel_id", "metric", "series_id", "period", "value", "ma3",
        F.coalesce(F.col("series_id") == F.col("leader"), F.lit(False)).alias("is_leader"),
    )


def _snapshot_cells(metrics: DataFrame) -> DataFrame:
    """Per panel and series: last non-null rate, mean of the last three, last non-null c12 and
    the calendar-year rate at the last rate. Cells of one row may come from different months."""
    present = F.col("value").isNotNull()
    newest = F.row_number().over(
        Window.partitionBy("panel_id", "series_id").orderBy(
            present.desc(), F.col("period").desc()
        )
    )
    ranked = metrics.withColumn("_n", F.when(present, newest))
    last3 = F.col("_n") <= 3
    has_c12 = F.col("c12").isNotNull()
    carried = [F.first(c).alias(c) for c in ("leader",) if c in metrics.columns]
    return ranked.groupBy("panel_id", "series_id").agg(
        F.max_by("value", F.when(present, F.col("period"))).alias("rate"),
        F.max(F.when(present, F.col("period"))).alias("rate_period"),
        F.when(F.count_if(last3) == 3, F.avg(F.when(last3, F.col("value")))).alias("ma3"),
        F.max_by("c12", F.when(has_c12, F.col("period"))).alias("c12"),
        F.max(F.when(has_c12, F.col("period"))).alias("c12_period"),
        F.max_by("cyear", F.when(present, F.col("period"))).alias("cyear"),
        *carried,
    )


def classification_snapshot(observations: DataFrame, catalog: DataFrame) -> DataFrame:
    cells = _snapshot_cells(classification_metrics(observations, catalog))
    return cells.where(F.col("rate_period").isNotNull()).select(
        "panel_id", "series_id", "rate", "rate_period", "ma3", "c12", "c12_period", "cyear",
        band("rate", "class_monthly").alias("rate_band"),
        band("c12", "class_12m").alias("c12_band"),
        F.coalesce(F.col("series_id") == F.col("leader"), F.lit(False)).alias("is_leader"),
    )


def core_metrics(observations: DataFrame, with_headline: bool = False) -> DataFrame:
    """Aligned core cells with their monthly median as one more series, compounded; with
    ``with_headline`` the headline is carried along as its own one-series family."""
    families = (CORE, HEADLINE) if with_headline else (CORE,)
    rows = observations.where(F.col("family").isin(*families))
    return panel_metrics(align_panel(with_family_median(rows, CORE)))


def core_trends(observations: DataFrame, n: int = 36, n_year: int = 48) -> DataFrame:
    """Cores, their median and the headline over the latest months, in one pass: the headline
    is its own family, so its cells are its own rows and its windows count its own rows."""
    rows = _latest_months(
        _metric_rows(core_metrics(observations, with_headline=True)),
        {"rate": n, "c12": n, "cyear": n_year},
    )
    role = (
        F.when(F.col("family") == HEADLINE, F.lit("headline"))
        .when(F.col("series_id") == MEDIAN_SERIES, F.lit("median"))
        .otherwise(F.lit("core"))
    )
    return rows.select(
        "panel_id",
        "metric",
        role.alias("role"),
        "series_id",
        "period",
        "value",
        F.when(F.col("family") != HEADLINE, F.col("ma3")).alias("ma3"),
    )


def core_snapshot(observations: DataFrame, catalog: DataFrame) -> DataFrame:
    cells = _snapshot_cells(core_metrics(observations)).where(F.col("rate_period").isNotNull())
    described = cells.join(
        catalog.select("series_id", "description"), "series_id", "left"
    )
    description = F.when(
        F.col("series_id") == MEDIAN_SERIES, F.lit(MEDIAN_DESCRIPTION)
    ).otherwise(F.coalesce(F.col("description"), F.lit("")))
    return described.select(
        "panel_id", "series_id", description.alias("description"), "rate", "rate_period", "ma3",
        "c12", "c12_period", band("rate", "monthly").alias("band"),
    )


def headline_core_gap(observations: DataFrame) -> DataFrame:
    """Headline against the median of the core measures, monthly and over 12 rows of each.

    One aggregate per panel month holds both sides; each side's 12-row window runs over the
    months in which that side has a row (a window keyed by the panel and a presence flag).
    """
    rows = observations.where(F.col("family").isin(CORE, HEADLINE))
    is_h, is_c = F.col("family") == HEADLINE, F.col("family") == CORE
    months = rows.groupBy("panel_id", "period").agg(
        F.max(F.when(is_h, F.col("value"))).alias("headline_rate"),
        F.median(F.when(is_c, F.col("value"))).alias("median_rate"),
        (F.count_if(is_h) > 0).alias("_has_h"),
        (F.count_if(is_c) > 0).alias("_has_c"),
    )
    with_c12 = months.select(
        "*",
        F.when(
            F.col("_has_h"), trailing_compound("headline_rate", 12, key=("panel_id", "_has_h"))
        ).alias("headline_c12"),
        F.when(
            F.col("_has_c"), trailing_compound("median_rate", 12, key=("panel_id", "_has_c"))
        ).alias("median_c12"),
    )
    return with_c12.where(F.col("_has_h") & F.col("_has_c")).select(
        "panel_id",
        "period",
        "headline_rate",
        "median_rate",
        (F.col("headline_rate") - F.col("median_rate")).alias("rate_gap"),
        "headline_c12",
        "median_c12",
        (F.col("headline_c12") - F.col("median_c12")).alias("c12_gap"),
    )
