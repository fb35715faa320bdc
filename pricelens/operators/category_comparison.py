"""Category rates of one panel against those of the others.

The input is the merged category history: one row per panel, exact category name and month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricelens.functions.columns import hierarchy_level, rounded

NATIONAL_PANEL = "N0000001"
MIN_PANELS = 5
OUTLIER_SPREADS = 5.0


def category_rate_outliers(history: DataFrame) -> DataFrame:
    """Rates over five times further from their category's median in all panels than half of the rates are.

    Medians are exact. They are aggregates of counts by value, so a category that very many panels report is
    combined where it is read.
    """
    peers = ["category_name", "period"]
    rates = history.dropna(subset=[*peers, "rate"]).select("panel_id", *peers, "rate", "rate_fetch_id")
    middle = rates.groupBy(*peers).agg(F.median("rate").alias("median"), F.count("*").alias("n_panels"))
    centred = rates.join(middle.where(F.col("n_panels") >= MIN_PANELS), peers).withColumn(
        "deviation", F.col("rate") - F.col("median")
    )
    spreads = centred.groupBy(*peers).agg(F.median(F.abs("deviation")).alias("spread"))
    far = rounded(F.abs("deviation")) > rounded(F.col("spread") * OUTLIER_SPREADS)
    return centred.join(spreads, peers).where(far).select(
        "panel_id", *peers, "rate", "median", "spread", "deviation", "n_panels", "rate_fetch_id"
    )


def regional_gap_drivers(history: DataFrame, national_panel: str = NATIONAL_PANEL) -> DataFrame:
    """Each category's part in how far a panel's prices rise faster than the national panel's.

    One row per category that either side has in a month that both have. A side without the category counts with
    weight 0 and the other side's rate, so its absence shows in ``weight_effect``.
    """
    rows = history.dropna(subset=["category_name", "period", "rate", "weight"]).where(
        hierarchy_level("category_name") == "subitem"
    )
    of_nation = F.col("panel_id") == national_panel
    national = rows.where(of_nation).select(
        "category_name", "period", F.col("rate").alias("national_rate"), F.col("weight").alias("national_weight")
    )
    panels = rows.where(~of_nation).select("panel_id", "period", "category_name", "rate", "weight")
    panels = panels.join(national.select("period").distinct(), "period", "left_semi")
    expected = panels.select("panel_id", "period").distinct().join(national, "period")
    both = panels.join(expected, ["panel_id", "period", "category_name"], "full_outer").select(
        "panel_id", "period", "category_name",
        F.coalesce("rate", "national_rate").alias("rate"), F.coalesce("weight", F.lit(0.0)).alias("weight"),
        F.coalesce("national_rate", "rate").alias("national_rate"),
        F.coalesce("national_weight", F.lit(0.0)).alias("national_weight"),
    )
    rate, weight, national_rate, national_weight = map(F.col, ("rate", "weight", "national_rate", "national_weight"))
    effects = both.withColumns({
        "rate_effect": (weight + national_weight) / 2 * (rate - national_rate) / 100,
        "weight_effect": (weight - national_weight) * (rate + national_rate) / 2 / 100,
    })
    gap = F.sum(F.col("rate_effect") + F.col("weight_effect")).over(Window.partitionBy("panel_id", "period"))
    return effects.withColumn("total_gap", gap)
