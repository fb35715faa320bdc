"""Per-series views of the observations: descriptions, labels, bands and freshness."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricelens.functions.columns import band, months_between_periods, percent_label
from pricelens.operators.series import rolling_compound


def describe_series(observations: DataFrame, catalog: DataFrame) -> DataFrame:
    """Catalog family, ordinal and description ('' when missing) of every series present."""
    present = observations.select("panel_id", "series_id").distinct()
    cat = catalog.select("series_id", "family", "ordinal", "description")
    return present.join(cat, "series_id").select(
        "panel_id", "series_id", "family", "ordinal",
        F.coalesce(F.col("description"), F.lit("")).alias("description"),
    )


def period_labels(observations: DataFrame) -> DataFrame:
    """Month labels used by the reports for every month present."""
    periods = observations.select("period").distinct()
    return periods.select(
        "period",
        F.date_format("period", "yyyy-MM").alias("label_iso"),
        F.date_format("period", "yyyyMM").alias("label_compact"),
        F.date_format("period", "MM/yyyy").alias("label_slash"),
        F.year("period").cast("int").alias("year"),
    )


def severity_bands(observations: DataFrame) -> DataFrame:
    """Labels of every monthly rate and 12-month rate under the report presets."""
    rows = rolling_compound(observations)
    return rows.select(
        "panel_id",
        "series_id",
        "period",
        band("value", "kpi_monthly").alias("kpi_monthly"),
        band("value", "sign").alias("sign"),
        band("value", "monthly").alias("monthly"),
        band("value", "class_monthly").alias("class_monthly"),
        band("c12", "kpi_12m").alias("kpi_12m"),
        band("c12", "class_12m").alias("class_12m"),
    )


def percent_labels(observations: DataFrame) -> DataFrame:
    """Report texts of every monthly rate and 12-month rate."""
    rows = rolling_compound(observations)
    return rows.select(
        "panel_id",
        "series_id",
        "period",
        percent_label("value", 2).alias("value_label"),
        percent_label("c12", 2).alias("c12_label"),
        percent_label("c12", 4).alias("c12_label4"),
    )


def series_freshness(observations: DataFrame) -> DataFrame:
    """Months each series lags behind its panel's most recent month."""
    last = observations.groupBy("panel_id", "series_id").agg(F.max("period").alias("last_period"))
    with_panel = last.withColumn(
        "panel_last_period", F.max("last_period").over(Window.partitionBy("panel_id"))
    )
    return with_panel.select(
        "panel_id", "series_id", "last_period", "panel_last_period",
        months_between_periods("panel_last_period", "last_period").alias("lag_months"),
    )
