"""Per-series operators on long observations ``(panel_id, series_id, period, value)``.

Every window here is keyed by (panel_id, series_id) and ordered by period: a key holds one monthly
history (hundreds of rows at most, whatever the size of the feed), and observations arrive
hash-partitioned by ``panel_id``, which already satisfies these windows. Frames count rows, not
calendar months: months missing from a series are bridged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricelens.functions.columns import compounded, direction, growth

SERIES_KEY = ("panel_id", "series_id")
# The family holding a level in percent rather than a monthly rate; it is never compounded.
LEVEL_FAMILY = "diffusion"


def series_window(key=SERIES_KEY):
    return Window.partitionBy(*key).orderBy("period")


def rate_series(observations: DataFrame) -> DataFrame:
    """Observations of every family that holds monthly rates."""
    return observations.where(F.col("family") != LEVEL_FAMILY)


def trailing_compound(value: str = "value", n: int = 12, key=SERIES_KEY) -> Column:
    """Compounded rate of the row and the n - 1 rows before it; null unless all n are non-null."""
    frame = series_window(key).rowsBetween(1 - n, 0)
    return F.when(
        F.count(value).over(frame) == n, compounded(F.product(growth(value)).over(frame))
    )


def trailing_mean(value: str = "value", n: int = 3, key=SERIES_KEY) -> Column:
    """Mean of the row and the n - 1 rows before it; null unless all n are non-null."""
    frame = series_window(key).rowsBetween(1 - n, 0)
    return F.when(F.count(value).over(frame) == n, F.avg(value).over(frame))


def whole_year_compound(value: str = "value", key=SERIES_KEY) -> Column:
    """Compounded rate of all non-null values of the row's calendar year, later months included."""
    year = Window.partitionBy(*key, F.year("period"))
    return compounded(F.product(growth(value)).over(year))


def year_to_date_compound(value: str = "value", key=SERIES_KEY) -> Column:
    """Compounded rate from the first row of the calendar year through this row."""
    frame = (
        Window.partitionBy(*key, F.year("period"))
        .orderBy("period")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return compounded(F.product(growth(value)).over(frame))


def rolling_compound(observations: DataFrame, n: int = 12) -> DataFrame:
    return rate_series(observations).select(
        *SERIES_KEY, "period", "value", trailing_compound("value", n).alias("c12")
    )


def calendar_compound(observations: DataFrame) -> DataFrame:
    """Whole-year compounded rate repeated on every row of the year (it looks ahead)."""
    return rate_series(observations).select(
        *SERIES_KEY, "period", "value", whole_year_compound("value").alias("cyear")
    )


def calendar_compound_running(observations: DataFrame) -> DataFrame:
    """True year-to-date compounded rate at every row."""
    return rate_series(observations).select(
        *SERIES_KEY, "period", "value", year_to_date_compound("value").alias("ytd")
    )


def moving_average(observations: DataFrame, n: int = 3) -> DataFrame:
    return observations.select(
        *SERIES_KEY, "period", "value", trailing_mean("value", n).alias("ma3")
    )


def monthly_change(observations: DataFrame) -> DataFrame:
    change = F.col("value") - F.lag("value").over(series_window())
    return observations.select(*SERIES_KEY, "period", "value", change.alias("change")).withColumn(
        "direction", direction("change")
    )


def annual_close(observations: DataFrame) -> DataFrame:
    """One compounded rate per series and calendar year; partial years compound what they hold."""
    return (
        rate_series(observations)
        .groupBy(*SERIES_KEY, F.year("period").alias("year"))
        .agg(
            compounded(F.product(growth("value"))).alias("close"),
            F.count(F.lit(1)).alias("n_months"),
            F.max("period").alias("last_period"),
        )
    )


def last_valid(observations: DataFrame) -> DataFrame:
    """Latest non-missing value of every series, with its month and the number of rows."""
    present = observations.where(F.col("value").isNotNull())
    return present.groupBy(*SERIES_KEY).agg(
        F.max("period").alias("period"),
        F.max_by("value", "period").alias("value"),
        F.count(F.lit(1)).alias("n_values"),
    )


def newest_first(key=SERIES_KEY) -> Column:
    """1 for the latest row of each key, 2 for the one before, and so on."""
    return F.row_number().over(Window.partitionBy(*key).orderBy(F.col("period").desc()))


def last_n(observations: DataFrame, n: int = 36, key=SERIES_KEY) -> DataFrame:
    """The n latest rows of each series, numbered from the newest (``position``)."""
    return (
        observations.withColumn("position", newest_first(key))
        .where(F.col("position") <= n)
        .withColumn("position", F.col("position").cast("int"))
    )


def tail_mean(observations: DataFrame, n: int = 12) -> DataFrame:
    """Mean of up to the n latest rows of each series."""
    tail = last_n(observations, n)
    return tail.groupBy(*SERIES_KEY).agg(
        F.avg("value").alias("mean"),
        F.count(F.lit(1)).alias("n_used"),
        F.min("period").alias("first_period"),
    )
