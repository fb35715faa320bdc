"""Family panels: the series of one family within one panel, compared month by month.

A family panel is bounded by the catalog (a few dozen series) times the months of history, and
observations arrive hash-partitioned by ``panel_id``; every aggregate and window here is keyed by
the panel, so alignment, medians, leaders and panel windows add no shuffle of their own.
Alignment is built from an aggregate and a window (no join), with explicit nulls for months a
member lacks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricelens.functions.columns import rounded
from pricelens.operators.series import (
    LEVEL_FAMILY,
    trailing_compound,
    whole_year_compound,
)

FAMILY_KEY = ("panel_id", "family")
MEDIAN_SERIES = "median"


def align_panel(observations: DataFrame) -> DataFrame:
    """One cell per panel, family member and panel month; null where the member has no row.

    Panel months are the months in which any member has a row; there is no calendar filling.
    """
    with_members = observations.withColumn(
        "_members", F.collect_set("series_id").over(Window.partitionBy(*FAMILY_KEY))
    )
    months = with_members.groupBy(*FAMILY_KEY, "period").agg(
        F.first("_members").alias("_members"),
        F.map_from_entries(F.collect_list(F.struct("series_id", "value"))).alias("_values"),
    )
    cells = months.select(*FAMILY_KEY, "period", "_values", F.explode("_members").alias("series_id"))
    return cells.select(
        *FAMILY_KEY, "series_id", "period", F.col("_values")[F.col("series_id")].alias("value")
    )


def panel_metrics(cells: DataFrame) -> DataFrame:
    """12-month and calendar-year compounded rates over aligned cells.

    A null cell blanks every 12-cell window it falls in; months absent from the whole family are
    bridged. The calendar-year rate compounds the series' non-null cells of the whole year and is
    null where the cell is null.
    """
    rates = cells.where(F.col("family") != LEVEL_FAMILY)
    return rates.select(
        *FAMILY_KEY,
        "series_id",
        "period",
        "value",
        trailing_compound("value", 12).alias("c12"),
        F.when(F.col("value").isNotNull(), whole_year_compound("value")).alias("cyear"),
    )


def cross_median(observations: DataFrame) -> DataFrame:
    """Exact median across the series of each family, per panel and month (bounded groups)."""
    return observations.groupBy(*FAMILY_KEY, "period").agg(
        F.median("value").alias("median"), F.count("value").alias("n_series")
    )


def with_family_median(observations: DataFrame, family: str = "core") -> DataFrame:
    """Rows plus, for ``family``, the monthly median of its series as the series 'median'.

    One aggregate per (panel, family, month) carries both the rows and the median, so the
    input is read once and no union of two branches is needed.
    """
    grouped = observations.groupBy("panel_id", "family", "period").agg(
        F.collect_list(F.struct("series_id", "value")).alias("_rows"),
        F.median("value").alias("_median"),
    )
    median_row = F.array(
        F.struct(F.lit(MEDIAN_SERIES).alias("series_id"), F.col("_median").alias("value"))
    )
    rows = F.when(F.col("family") == family, F.concat("_rows", median_row)).otherwise(
        F.col("_rows")
    )
    return grouped.select("panel_id", "family", "period", F.inline(rows)).select(
        "panel_id", "series_id", "family", "period", "value"
    )


def append_median_series(core: DataFrame) -> DataFrame:
    """Core rows plus their monthly median as the series 'median'."""
    return with_family_median(core, "core")


def with_leader(cells: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add ``leader``: per panel and family, the series with the greatest value in the family's
    last panel month, ties to the smaller catalog ordinal (a window, no second pass)."""
    with_ordinal = cells.join(
        catalog.select("series_id", "ordinal"), "series_id", "left"
    )
    family = Window.partitionBy(*FAMILY_KEY)
    is_last = F.col("period") == F.max("period").over(family)
    candidate = F.when(
        is_last & F.col("value").isNotNull(),
        F.struct(rounded("value").alias("v"), (-F.col("ordinal")).alias("o")),
    )
    return with_ordinal.withColumn("leader", F.max_by("series_id", candidate).over(family)).drop(
        "ordinal"
    )


def _with_ordinal(observations: DataFrame, catalog: DataFrame) -> DataFrame:
    return observations.join(catalog.select("series_id", "ordinal"), "series_id")


def _leader():
    """Greatest value, ties to the smaller catalog ordinal."""
    return F.max_by(
        F.struct("series_id", "value"),
        F.struct(rounded("value").alias("v"), (-F.col("ordinal")).alias("o")),
    )


def leader_history(observations: DataFrame, catalog: DataFrame) -> DataFrame:
    """The leading series of each panel, family and month, among series with a row that month."""
    rows = _with_ordinal(observations.where(F.col("value").isNotNull()), catalog)
    return rows.groupBy(*FAMILY_KEY, "period").agg(
        _leader().alias("_l"), F.count(F.lit(1)).alias("n_candidates")
    ).select(*FAMILY_KEY, "period", "_l.series_id", "_l.value", "n_candidates")


def family_leader(observations: DataFrame, catalog: DataFrame) -> DataFrame:
    """The leading series in the latest month of each panel and family."""
    last = F.max("period").over(Window.partitionBy(*FAMILY_KEY))
    latest = observations.withColumn("_last", last).where(F.col("period") == F.col("_last"))
    return leader_history(latest.drop("_last"), catalog)


def last_periods(observations: DataFrame, n: int = 36) -> DataFrame:
    """Observations in the n latest panel months of each panel and family."""
    back = F.dense_rank().over(Window.partitionBy(*FAMILY_KEY).orderBy(F.col("period").desc()))
    return (
        observations.withColumn("months_back", back.cast("int"))
        .where(F.col("months_back") <= n)
        .select(*FAMILY_KEY, "series_id", "period", "value", "months_back")
    )
