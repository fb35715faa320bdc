"""Headline and diffusion reports: indicator cards, charts and target bands per panel.

Inputs are current observations, hash-partitioned by ``panel_id``; each report is a handful of
windows and aggregates keyed by the panel, so a report adds no shuffle beyond that layout.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricelens.functions.columns import band, compounded, direction, growth, rounded
from pricelens.operators.series import (
    annual_close,
    last_n,
    newest_first,
    trailing_compound,
    trailing_mean,
)

HEADLINE, DIFFUSION = "headline", "diffusion"
KPI_COLUMNS = (
    "panel_id", "period", "rate", "prev_rate", "rate_change", "rate_direction", "rate_band", "c12",
    "prev_c12", "c12_change", "c12_direction", "c12_band", "cyear", "cyear_year", "diffusion",
    "diffusion_period", "diffusion_change", "diffusion_direction",
)
# The diffusion chart's reference level: half of the basket items rising.
DIFFUSION_REFERENCE_LEVEL = 50.0


def family_rows(observations: DataFrame, family: str) -> DataFrame:
    return observations.where(F.col("family") == family)


def headline_with_c12(observations: DataFrame) -> DataFrame:
    """Headline rows with the 12-row compounded rate over the series' own rows."""
    return family_rows(observations, HEADLINE).select(
        "panel_id", "series_id", "period", "value", trailing_compound("value", 12).alias("c12")
    )


def headline_kpis(observations: DataFrame) -> DataFrame:
    """One indicator-card row per panel with headline rows.

    Headline and diffusion rows are read in one pass and reduced by one aggregate per panel.
    """
    rows = observations.where(F.col("family").isin(HEADLINE, DIFFUSION)).select(
        "panel_id", "series_id", "family", "period", "value",
        F.when(F.col("family") == HEADLINE, trailing_compound("value", 12)).alias("c12"),
        newest_first().alias("_n"),
    )
    is_h = F.col("family") == HEADLINE
    is_d = F.col("family") == DIFFUSION
    h_last_year = F.year(F.max(F.when(is_h, F.col("period"))).over(Window.partitionBy("panel_id")))
    rows = rows.withColumn("_last_year", h_last_year)

    def pick(cond, col):
        return F.max(F.when(cond, F.col(col)))

    first, second = F.col("_n") == 1, F.col("_n") == 2
    cards = rows.groupBy("panel_id").agg(
        pick(is_h, "period").alias("period"),
        pick(is_h & first, "value").alias("rate"),
        pick(is_h & second, "value").alias("prev_rate"),
        pick(is_h & first, "c12").alias("c12"),
        pick(is_h & second, "c12").alias("prev_c12"),
        compounded(
            F.product(F.when(is_h & (F.year("period") == F.col("_last_year")), growth("value")))
        ).alias("cyear"),
        F.max("_last_year").alias("cyear_year"),
        pick(is_d & first, "value").alias("diffusion"),
        pick(is_d, "period").alias("diffusion_period"),
        pick(is_d & second, "value").alias("_prev_diffusion"),
        F.count_if(is_h).alias("_n_headline"),
    ).where(F.col("_n_headline") > 0)
    rate_change = F.col("rate") - F.col("prev_rate")
    c12_change = F.col("c12") - F.col("prev_c12")
    diffusion_change = F.coalesce(F.col("diffusion") - F.col("_prev_diffusion"), F.lit(0.0))
    return cards.select(
        "panel_id",
        "period",
        "rate",
        "prev_rate",
        rate_change.alias("rate_change"),
        direction(rate_change).alias("rate_direction"),
        band("rate", "kpi_monthly").alias("rate_band"),
        "c12",
        "prev_c12",
        c12_change.alias("c12_change"),
        direction(c12_change).alias("c12_direction"),
        band("c12", "kpi_12m").alias("c12_band"),
        "cyear",
        F.col("cyear_year").cast("int").alias("cyear_year"),
        "diffusion",
        "diffusion_period",
        diffusion_change.alias("diffusion_change"),
        direction(diffusion_change).alias("diffusion_direction"),
    )


def headline_monthly(observations: DataFrame, n: int = 36) -> DataFrame:
    """The n latest headline rates with a 3-point average over the kept rows and a sign band."""
    kept = last_n(family_rows(observations, HEADLINE), n)
    return kept.select(
        "panel_id",
        "period",
        F.col("value").alias("rate"),
        trailing_mean("value", 3).alias("ma3"),
        band("value", "sign").alias("sign_band"),
    )


def headline_12m_rows(observations: DataFrame, n: int = 48) -> DataFrame:
    """The n latest non-null 12-month headline rates with their 3-point average."""
    valid = headline_with_c12(observations).where(F.col("c12").isNotNull())
    kept = last_n(valid, n)
    return kept.select("panel_id", "series_id", "period", "c12", trailing_mean("c12", 3).alias("ma3"))


def headline_12m(observations: DataFrame, targets: DataFrame, n: int = 48) -> DataFrame:
    rows = headline_12m_rows(observations, n).withColumn("year", F.year("period"))
    with_targets = rows.join(targets, "year", "left")
    return with_targets.select(
        "panel_id",
        "period",
        "c12",
        "ma3",
        "target",
        (F.col("target") - F.col("tolerance")).alias("band_low"),
        (F.col("target") + F.col("tolerance")).alias("band_high"),
    )


def target_bands(observations: DataFrame, targets: DataFrame, n: int = 48) -> DataFrame:
    """Target band per panel and year over the span of the 12-month chart."""
    rows = headline_12m_rows(observations, n)
    spans = rows.groupBy("panel_id", F.year("period").alias("year")).agg(
        F.min("period").alias("first_period"), F.max("period").alias("last_period")
    )
    return spans.join(targets, "year").select(
        "panel_id",
        F.col("year").cast("int").alias("year"),
        "first_period",
        "last_period",
        "target",
        (F.col("target") - F.col("tolerance")).alias("band_low"),
        (F.col("target") + F.col("tolerance")).alias("band_high"),
    )


def headline_annual(observations: DataFrame) -> DataFrame:
    closes = annual_close(family_rows(observations, HEADLINE))
    return closes.select(
        "panel_id",
        F.col("year").cast("int").alias("year"),
        "close",
        "n_months",
        band("close", "annual").alias("band"),
    )


def headline_recent(observations: DataFrame, n: int = 14) -> DataFrame:
    """The n latest headline rates, newest first."""
    rows = family_rows(observations, HEADLINE).withColumn("recency", newest_first().cast("int"))
    return rows.where(F.col("recency") <= n).select(
        "panel_id", "recency", "period", F.col("value").alias("rate"),
        band("value", "monthly").alias("band"),
    )


def diffusion_trend(observations: DataFrame, n: int = 60) -> DataFrame:
    kept = last_n(family_rows(observations, DIFFUSION), n)
    return kept.select(
        "panel_id",
        "period",
        "value",
        trailing_mean("value", 3).alias("ma3"),
        F.lit(DIFFUSION_REFERENCE_LEVEL).alias("reference_level"),
    )


def diffusion_summary(observations: DataFrame) -> DataFrame:
    rows = family_rows(observations, DIFFUSION).withColumn("_n", newest_first())
    last3 = F.col("_n") <= 3
    return rows.groupBy("panel_id").agg(
        F.max("period").alias("current_period"),
        F.max(F.when(F.col("_n") == 1, F.col("value"))).alias("current"),
        F.when(F.count_if(last3) == 3, F.avg(F.when(last3, F.col("value")))).alias("ma3"),
        F.avg(F.when(F.col("_n") <= 12, F.col("value"))).alias("mean12"),
        F.count(F.lit(1)).alias("n_values"),
    )


def _band_status(value, low, high):
    v, lo, hi = rounded(value), rounded(low), rounded(high)
    return F.when(v < lo, "below").when(v > hi, "above").otherwise("inside")


def target_band_status(observations: DataFrame, targets: DataFrame) -> DataFrame:
    """Month by month, whether each panel's 12-month headline rate is below, inside or above
    the year's target band."""
    rows = headline_with_c12(observations).where(F.col("c12").isNotNull())
    joined = rows.withColumn("year", F.year("period")).join(targets, "year")
    low = F.col("target") - F.col("tolerance")
    high = F.col("target") + F.col("tolerance")
    return joined.select(
        "panel_id", "period", "c12", "target", low.alias("band_low"), high.alias("band_high"),
        _band_status(F.col("c12"), low, high).alias("status"),
    )


def annual_target_check(observations: DataFrame, targets: DataFrame) -> DataFrame:
    """Each panel's calendar-year headline close against that year's target band."""
    closes = annual_close(family_rows(observations, HEADLINE))
    joined = closes.join(targets, "year")
    low = F.col("target") - F.col("tolerance")
    high = F.col("target") + F.col("tolerance")
    return joined.select(
        "panel_id",
        F.col("year").cast("int").alias("year"),
        "close",
        "n_months",
        (F.col("n_months") == 12).alias("complete"),
        "target",
        low.alias("band_low"),
        high.alias("band_high"),
        _band_status(F.col("close"), low, high).alias("status"),
    )
