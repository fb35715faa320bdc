"""Core rates and accumulated contributions, from the merged rate and weight history of all categories.

``history`` has one row per panel, exact category name and month (``category_rate_history``). One month of one
panel holds at most the categories of a basket, so its rows can be ordered or gathered within a task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricelens.functions.columns import compounded, growth, hierarchy_level, months_between_periods
from pricelens.operators.basket import RANK_LIMITS

TRIMMED_SHARE = 0.2
WINDOW_MONTHS = 12


def basket_core_measures(history: DataFrame, trimmed_share: float = TRIMMED_SHARE) -> DataFrame:
    """Diffusion, weighted mean and trimmed mean of the rates of each panel, month and basket level.

    The trimmed mean leaves out ``trimmed_share`` of the summed weight at either end of the rates; a category
    that is cut by a bound counts with the part of its weight inside.
    """
    keys = ["panel_id", "period", "level"]
    rows = history.withColumn("level", hierarchy_level("category_name")).where(
        F.col("level").isin(*RANK_LIMITS)
        & F.col("period").isNotNull() & F.col("rate").isNotNull() & (F.col("weight") > 0)
    )
    total = F.sum("weight").over(Window.partitionBy(*keys))
    upto = F.sum("weight").over(
        Window.partitionBy(*keys).orderBy("rate", "category_name").rowsBetween(Window.unboundedPreceding, 0)
    )
    placed = rows.withColumns({"total": total, "upto": upto})
    inside = F.greatest(
        F.lit(0.0),
        F.least(F.col("upto"), F.col("total") * (1 - trimmed_share))
        - F.greatest(F.col("upto") - F.col("weight"), F.col("total") * trimmed_share),
    )
    return placed.withColumn("inside", inside).groupBy(*keys).agg(
        F.count("*").alias("n_categories"),
        (F.count_if(F.col("rate") > 0) * 100.0 / F.count("*")).alias("diffusion"),
        (F.sum(F.col("weight") * F.col("rate")) / F.sum("weight")).alias("weighted_mean"),
        (F.sum(F.col("inside") * F.col("rate")) / F.sum("inside")).alias("trimmed_mean"),
    )


def contributions_12m(history: DataFrame, months: int = WINDOW_MONTHS) -> DataFrame:
    """What each category added to a panel's compounded total over its latest unbroken run of months.

    A month's contribution is scaled by the growth of the total before it, so contributions that add up to the
    total every month add up to the compounded total too. At most ``months`` months are taken.
    """
    level = F.col("level")
    rows = history.dropna(subset=["category_name", "period", "rate", "weight"]).select(
        "panel_id", "period", "category_name", "rate_fetch_id", hierarchy_level("category_name").alias("level"),
        (F.col("weight") / F.lit(100.0) * F.col("rate")).alias("contribution"),
    )
    newest_total = F.when(level == "total", F.struct(-F.col("rate_fetch_id"), F.col("category_name")))
    baskets = rows.groupBy("panel_id", "period").agg(
        F.coalesce(
            F.min_by("contribution", newest_total),
            F.sum(F.when(level == "subitem", F.col("contribution"))),
            F.lit(0.0),
        ).alias("total"),
        F.collect_list(F.struct("category_name", "level", "contribution")).alias("categories"),
    )
    panel = Window.partitionBy("panel_id")
    place = F.row_number().over(panel.orderBy(F.col("period").desc()))
    # Months are distinct, so a month is as old as its place only if none is missing after it.
    age = months_between_periods(F.max("period").over(panel), "period")
    recent = baskets.withColumns({"place": place, "age": age}).where(
        (F.col("age") == F.col("place") - 1) & (F.col("place") <= months)
    )
    earlier = panel.orderBy("period").rowsBetween(Window.unboundedPreceding, -1)
    scaled = recent.select(
        "panel_id", "categories",
        F.coalesce(F.product(growth("total")).over(earlier), F.lit(1.0)).alias("scale"),
        F.min("period").over(panel).alias("first_period"),
        F.max("period").over(panel).alias("last_period"),
        F.count("*").over(panel).cast("int").alias("n_months"),
        compounded(F.product(growth("total")).over(panel)).alias("window_total"),
    )
    window = ["first_period", "last_period", "n_months"]
    return scaled.select("panel_id", *window, "scale", "window_total", F.inline("categories")).groupBy(
        "panel_id", "category_name", "level", *window
    ).agg(
        F.sum(F.col("contribution") * F.col("scale")).alias("accumulated"),
        F.max("window_total").alias("window_total"),
    )
