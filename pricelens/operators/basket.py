"""Basket of a category cube: rate/weight pairing, contributions, totals and rankings.

Input is a panel's newest cube fetch in long form (``current_cube``), which arrives
hash-partitioned by ``panel_id``. Every step here is an aggregate or a window keyed by the panel
(plus period, name or level), so the whole chain runs on that one layout without another
shuffle; a panel's rows come from one payload and are bounded by its size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricelens.functions.columns import band, hierarchy_level, rounded
from pricelens.sources.cube_feed import RATE_VARIABLE, WEIGHT_VARIABLE

# Ranked levels and how many categories each keeps (the all-items and uncoded rows are not ranked).
RANK_LIMITS = {"group": 9, "subgroup": 10, "item": 10, "subitem": 10}
# Width of the largest bar of a level in the ranking table.
RELATIVE_SIZE_SCALE = 90

BASKET_COLUMNS = (
    "panel_id", "period", "category_name", "level", "rate", "weight", "contribution", "source_pos",
)
RANKING_COLUMNS = (
    "panel_id", "period", "level", "rank", "category_name", "weight", "rate", "contribution",
    "share", "band", "relative_size", "total", "total_source",
)


def _name_groups(cube: DataFrame) -> DataFrame:
    """One row per (panel, period, exact name) with its pairs of rate and weight rows.

    A name found k times as rate and j times as weight gives k x j pairs, built row-locally
    from the two short lists of that name; names on one side only get an empty list.
    """
    var = F.col("variable_id")
    side = F.struct(F.col("value").alias("v"), F.col("source_pos").alias("p"))
    grouped = cube.groupBy("panel_id", "period", "category_name").agg(
        F.collect_list(F.when(var == RATE_VARIABLE, side)).alias("_rates"),
        F.collect_list(F.when(var == WEIGHT_VARIABLE, side)).alias("_weights"),
    )
    pairs = F.flatten(
        F.transform(
            "_rates",
            lambda r: F.transform(
                "_weights",
                lambda w: F.struct(
                    r["v"].alias("rate"), w["v"].alias("weight"),
                    r["p"].alias("rate_pos"), w["p"].alias("weight_pos"),
                ),
            ),
        )
    )
    return grouped.select("panel_id", "period", "category_name", pairs.alias("_pairs"))


def pair_rate_weight(cube: DataFrame) -> DataFrame:
    """Rate and weight rows of each (panel, period) paired on the exact category name; pairs
    with a null side are kept."""
    return _name_groups(cube).select("panel_id", "period", "category_name", F.inline("_pairs"))


def basket_from_pairs(pairs: DataFrame) -> DataFrame:
    """Pairs of a readable month with both sides present, their contribution (weight / 100 x rate) and level.

    ``weight_pos`` is kept as a last tie-breaker for repeated names.
    """
    return pairs.dropna(subset=["period", "rate", "weight"]).select(
        "panel_id",
        "period",
        "category_name",
        hierarchy_level("category_name").alias("level"),
        "rate",
        "weight",
        (F.col("weight") / F.lit(100.0) * F.col("rate")).alias("contribution"),
        F.col("rate_pos").alias("source_pos"),
        "weight_pos",
    )


def with_latest_period(cube: DataFrame) -> DataFrame:
    """Rows of each panel's greatest period, chosen before any null value is dropped.

    A panel whose months are all unreadable keeps its rows, under a null period.
    """
    latest = F.max("period").over(Window.partitionBy("panel_id"))
    return cube.withColumn("_latest", latest).where(F.col("period").eqNullSafe(F.col("_latest"))).drop("_latest")


def basket_history(cube: DataFrame) -> DataFrame:
    """Baskets of every period of each panel's current cube."""
    return basket_from_pairs(pair_rate_weight(cube))


def current_basket(cube: DataFrame) -> DataFrame:
    """Basket of each panel's latest cube period."""
    return basket_from_pairs(pair_rate_weight(with_latest_period(cube)))


def basket_summary(cube: DataFrame) -> DataFrame:
    """Per panel with cube rows: latest period, basket size, all-items rows and subitem sums.

    Computed in one pass over the latest period's name groups; an outer generator keeps a row
    for names without a complete pair, so panels with an empty basket are still present.
    """
    groups = _name_groups(with_latest_period(cube))
    pairs = groups.select("panel_id", "period", "category_name", F.inline_outer("_pairs"))
    valid = F.col("period").isNotNull() & F.col("rate").isNotNull() & F.col("weight").isNotNull()
    rows = pairs.select(
        "panel_id", "period", valid.alias("_valid"),
        hierarchy_level("category_name").alias("level"),
        (F.col("weight") / F.lit(100.0) * F.col("rate")).alias("contribution"),
        F.col("rate_pos").alias("source_pos"), "weight_pos",
    )
    is_total = F.col("_valid") & (F.col("level") == "total")
    is_subitem = F.col("_valid") & (F.col("level") == "subitem")
    return rows.groupBy("panel_id").agg(
        F.max("period").alias("period"),
        F.count_if("_valid").alias("n_pairs"),
        F.count_if(is_total).alias("n_total"),
        _total_row_contribution(is_total).alias("total_row"),
        F.count_if(is_subitem).alias("n_subitems"),
        F.coalesce(F.sum(F.when(is_subitem, F.col("contribution"))), F.lit(0.0)).alias(
            "subitem_sum"
        ),
    )


def latest_cube_period(cube: DataFrame) -> DataFrame:
    """Per panel: latest period, its rows, its non-null values, and whether it holds placeholders only."""
    latest = with_latest_period(cube)
    return (
        latest.groupBy("panel_id", "period")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.count("value").alias("n_values"))
        .withColumn("placeholders_only", F.col("n_values") == 0)
    )


def _total_row_contribution(is_total):
    """Contribution of the all-items row with the smallest source position."""
    return F.min_by(
        F.col("contribution"), F.when(is_total, F.struct("source_pos", "weight_pos"))
    )


def basket_total(cube: DataFrame) -> DataFrame:
    """Reconstructed all-items contribution of each panel's latest period: the published total row
    when there is one, else the sum of subitems (0 when none)."""
    summary = basket_summary(cube)
    has_total = F.col("n_total") > 0
    return summary.select(
        "panel_id",
        "period",
        F.when(has_total, F.col("total_row")).otherwise(F.col("subitem_sum")).alias("total"),
        F.when(has_total, F.lit("total_row")).otherwise(F.lit("subitems")).alias("total_source"),
        F.col("n_subitems").cast("long").alias("n_subitems"),
        "subitem_sum",
    )


def rank_contributions(basket: DataFrame) -> DataFrame:
    """Per panel, period and ranked level: the largest signed contributions with their share of
    the reconstructed total, band and relative bar size."""
    per_period = Window.partitionBy("panel_id", "period")
    level = F.col("level")
    has_total = F.max((level == "total").cast("int")).over(per_period) > 0
    total_row = _total_row_contribution(level == "total").over(per_period)
    subitem_sum = F.coalesce(
        F.sum(F.when(level == "subitem", F.col("contribution"))).over(per_period), F.lit(0.0)
    )
    with_total = basket.select(
        *basket.columns,
        F.when(has_total, total_row).otherwise(subitem_sum).alias("total"),
        F.when(has_total, F.lit("total_row")).otherwise(F.lit("subitems")).alias("total_source"),
    )
    per_level = Window.partitionBy("panel_id", "period", "level")
    order = per_level.orderBy(
        rounded("contribution").desc(), F.col("source_pos").asc(), F.col("weight_pos").asc()
    )
    widest = max(RANK_LIMITS.values())
    ranked = (
        with_total.where(level.isin(*RANK_LIMITS))
        .withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= widest)
    )
    limit = F.lit(widest)
    for name, n in RANK_LIMITS.items():
        if n != widest:
            limit = F.when(level == name, F.lit(n)).otherwise(limit)
    kept = ranked.where(F.col("rank") <= limit)
    largest = F.max("contribution").over(per_level)
    relative = F.when(
        rounded(largest) > 0,
        rounded(F.col("contribution") / largest * F.lit(RELATIVE_SIZE_SCALE)).try_cast("int"),
    ).otherwise(F.lit(0))
    share = F.when(
        rounded("total") != 0, F.col("contribution") / F.abs(F.col("total")) * F.lit(100.0)
    )
    return kept.select(
        "panel_id",
        "period",
        "level",
        F.col("rank").cast("int").alias("rank"),
        "category_name",
        "weight",
        "rate",
        "contribution",
        share.alias("share"),
        band("contribution", "contribution").alias("band"),
        relative.alias("relative_size"),
        "total",
        "total_source",
    )


def top_contributions(cube: DataFrame) -> DataFrame:
    """Ranking of each panel's latest basket."""
    return rank_contributions(current_basket(cube))


def contribution_history(cube: DataFrame) -> DataFrame:
    """Rankings of every period held by each panel's current cube."""
    return rank_contributions(basket_history(cube))


def basket_reconciliation(basket: DataFrame) -> DataFrame:
    """Per panel and ranked level: categories, summed weights and contributions, against the
    published all-items contribution. One aggregate per panel; levels are unrolled row-locally."""
    level = F.col("level")
    aggs = [_total_row_contribution(level == "total").alias("total_row_contribution")]
    for name in RANK_LIMITS:
        aggs += [
            F.count_if(level == name).alias(f"n_{name}"),
            F.coalesce(F.sum(F.when(level == name, F.col("weight"))), F.lit(0.0)).alias(f"w_{name}"),
            F.coalesce(F.sum(F.when(level == name, F.col("contribution"))), F.lit(0.0)).alias(
                f"c_{name}"
            ),
        ]
    per_panel = basket.groupBy("panel_id", "period").agg(*aggs)
    levels = F.array(
        *[
            F.struct(
                F.lit(name).alias("level"),
                F.col(f"n_{name}").cast("long").alias("n_categories"),
                F.col(f"w_{name}").alias("weight_sum"),
                F.col(f"c_{name}").alias("contribution_sum"),
            )
            for name in RANK_LIMITS
        ]
    )
    rows = per_panel.select("panel_id", "period", "total_row_contribution", F.inline(levels))
    return rows.select(
        "panel_id", "period", "level", "n_categories", "weight_sum", "contribution_sum",
        "total_row_contribution",
        (F.col("contribution_sum") - F.col("total_row_contribution")).alias("gap"),
    )


def cube_status(heads: DataFrame, cube: DataFrame) -> DataFrame:
    """Per panel: whether its newest cube fetch gives a usable basket, and why not."""
    summary = basket_summary(cube)
    both = heads.select("panel_id", "fetch_id", "fetched_at").join(summary, "panel_id", "left")
    n_pairs = F.coalesce(F.col("n_pairs"), F.lit(0)).cast("long")
    status = (
        F.when(F.col("period").isNull() & F.col("n_pairs").isNull(), F.lit("failed"))
        .when(n_pairs == 0, F.lit("empty_basket"))
        .when(F.col("n_total") == 0, F.lit("no_total"))
        .otherwise(F.lit("ok"))
    )
    return both.select(
        "panel_id", "fetch_id", "fetched_at", status.alias("status"),
        F.col("period").alias("latest_period"), n_pairs.alias("n_pairs"),
    )
