"""Seasonal adjustment of monthly rates."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricelens.functions.columns import compounded, growth

MONTHS = range(1, 13)


def seasonally_adjusted_rates(observations: DataFrame) -> DataFrame:
    """Each rate without its month's usual deviation from the trend, and the pace of three such rates a year.

    The trend is a centred average over 13 calendar months, the outer two counting half. A series that lacks a
    trend in some month of the year has nulls. All windows are keyed by the series, so none adds a shuffle.
    """
    series = Window.partitionBy("panel_id", "series_id")
    by_month = series.orderBy("month")
    around = by_month.rangeBetween(-6, 6)
    halves = F.sum("value").over(by_month.rangeBetween(-6, 5)) + F.sum("value").over(by_month.rangeBetween(-5, 6))
    dated = observations.withColumn("month", F.year("period") * 12 + F.month("period"))
    trends = dated.withColumn("gap", F.when(F.count("value").over(around) == 13, F.col("value") - halves / 24))
    factors = F.array(*[F.avg(F.when(F.month("period") == m, F.col("gap"))).over(series) for m in MONTHS])
    usual = F.aggregate("factors", F.lit(0.0), lambda total, factor: total + factor) / len(MONTHS)
    seasonal = F.element_at("factors", F.month("period")) - usual
    adjusted = trends.withColumn("factors", factors).withColumn("seasonal", seasonal).withColumn(
        "adjusted", F.col("value") - F.col("seasonal")
    )
    quarter = by_month.rangeBetween(-2, 0)
    pace = F.pow(F.product(growth("adjusted")).over(quarter), 4)
    return adjusted.select(
        "panel_id", "series_id", "period", "value", "seasonal", "adjusted",
        F.when(F.count("adjusted").over(quarter) == 3, compounded(pace)).alias("annualised"),
    )
