"""Category-cube feed: nested JSON bodies to long rows of variable, category, month and value.

A body is an array of variables; each variable holds results; a result names its categories in
the ``categoria`` map of its first classification and its months in the ``serie`` maps of its
series. Flattening is row-local: ``transform``/``flatten`` build the (result, category) list of a
variable in payload order, so ``posexplode`` numbers them without a window or shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelens.functions.columns import parse_number, parse_period_key
from pricelens.sources.fetches import dedupe_fetches, newest_fetches, parse_json_array, single_fetches

# Declared payload schema; unknown fields and further classifications are ignored.
CUBE_PAYLOAD_SCHEMA = (
    "array<struct<id:string, resultados:array<struct<"
    "classificacoes:array<struct<categoria:map<string,string>>>, "
    "series:array<struct<serie:map<string,string>>>>>>>"
)
RATE_VARIABLE, WEIGHT_VARIABLE = "63", "66"

CUBE_COLUMNS = (
    "fetch_id", "panel_id", "variable_id", "category_id", "category_name", "period", "value",
    "source_pos",
)


def _categories_of_result(result):
    """(category id, name, series) of a result's first classification, in payload order."""
    categories = F.map_entries(F.get(result["classificacoes"], 0)["categoria"])
    return F.transform(
        categories,
        lambda e: F.struct(
            e["key"].alias("category_id"),
            e["value"].alias("category_name"),
            result["series"].alias("series"),
        ),
    )


def flatten_cube_bodies(fetches: DataFrame, *keep: str) -> DataFrame:
    """Long cube rows with the raw cell text kept as ``value_text``.

    The body is parsed once in its own projection; the outer generator and the filter after it
    keep the optimizer from pushing a second parse below that projection.
    """
    parsed = fetches.select(*keep, parse_json_array("body", CUBE_PAYLOAD_SCHEMA).alias("_parsed"))
    p = F.col("_parsed.items")
    ok = p.isNotNull() & ~F.exists(p, lambda v: v.isNull())
    variables = parsed.select(*keep, F.explode_outer(F.when(ok, p)).alias("v")).where(
        F.col("v").isNotNull()
    )
    pairs = variables.select(
        *keep,
        F.col("v.id").alias("variable_id"),
        F.posexplode(
            F.flatten(
                F.filter(
                    F.transform(F.col("v.resultados"), _categories_of_result),
                    lambda a: a.isNotNull(),
                )
            )
        ).alias("_pos", "c"),
    )
    series = pairs.select(
        *keep,
        "variable_id",
        F.col("c.category_id").alias("category_id"),
        F.col("c.category_name").alias("category_name"),
        (F.col("_pos") + 1).cast("long").alias("source_pos"),
        F.explode(F.col("c.series")).alias("s"),
    )
    cells = series.select(
        *keep, "variable_id", "category_id", "category_name", "source_pos",
        F.explode(F.map_entries(F.col("s.serie"))).alias("cell"),
    )
    return cells.select(
        *keep,
        "variable_id",
        "category_id",
        "category_name",
        parse_period_key(F.col("cell.key")).alias("period"),
        F.col("cell.value").alias("value_text"),
        parse_number(F.col("cell.value")).alias("value"),
        "source_pos",
    )


def parse_cube_payloads(cube_fetches: DataFrame) -> DataFrame:
    """Every landed cube fetch flattened to ``fetch_id, panel_id, variable_id, category_id,
    category_name, period, value, source_pos``."""
    return flatten_cube_bodies(single_fetches(cube_fetches), "fetch_id", "panel_id").select(
        *CUBE_COLUMNS
    )


def unparsable_cube_fetches(cube_fetches: DataFrame) -> DataFrame:
    """Cube fetches whose body gives no rows. Only ids leave the tasks that parse, never a body."""
    usable = flatten_cube_bodies(cube_fetches, "fetch_id").select("fetch_id").distinct()
    fetches = dedupe_fetches(cube_fetches.select("fetch_id", "panel_id", "fetched_at", "landed_at", "http_status"))
    return fetches.join(usable, "fetch_id", "left_anti")


def cube_heads(cube_fetches: DataFrame) -> DataFrame:
    """The newest cube fetch of each panel (greatest fetched_at, then fetch_id), failed or not."""
    cols = ["fetch_id", "panel_id", "fetched_at", "body"]
    return newest_fetches(cube_fetches.select(*cols), ["panel_id"])


def rate_and_weight_rows(flat: DataFrame) -> DataFrame:
    return flat.where(F.col("variable_id").isin(RATE_VARIABLE, WEIGHT_VARIABLE))


def current_cube(cube_fetches: DataFrame) -> DataFrame:
    """Rate and weight rows of each panel's newest cube fetch.

    The newest-fetch aggregate leaves the rows hash-partitioned by ``panel_id``; the basket,
    totals and rankings downstream are all keyed by panel and reuse that layout.
    """
    flat = flatten_cube_bodies(cube_heads(cube_fetches), "fetch_id", "panel_id")
    return rate_and_weight_rows(flat).select(*CUBE_COLUMNS)


def recent_cube_slice(flat: DataFrame, as_of: dt.date) -> DataFrame:
    """Rate and weight rows of the four months ending at ``as_of``'s month."""
    m = F.trunc(F.lit(as_of), "month")
    return rate_and_weight_rows(flat).where(
        F.col("period").between(F.add_months(m, -3), m)
    )


def category_names(cube_fetches: DataFrame) -> DataFrame:
    """Every distinct category name of any fetch."""
    return flatten_cube_bodies(cube_fetches).select("category_name").distinct()


def cell_text_counts(cube_fetches: DataFrame) -> DataFrame:
    """Every distinct cube cell text with its number and its parsed value."""
    flat = flatten_cube_bodies(single_fetches(cube_fetches), "fetch_id")
    return (
        flat.groupBy("value_text")
        .agg(F.count(F.lit(1)).alias("n_cells"))
        .select("value_text", parse_number("value_text").alias("value"), "n_cells")
    )


def category_rate_history(cube_fetches: DataFrame) -> DataFrame:
    """Rate and weight per panel, exact category name and month, the newest published value
    winning (greatest fetched_at, then fetch_id, then the smallest source_pos).

    One aggregation keyed by (panel, name, month); placeholders never overwrite published values.
    Copies of a fetch give the same values, so they need not be removed first.
    """
    flat = flatten_cube_bodies(cube_fetches, "fetch_id", "panel_id", "fetched_at")
    published = rate_and_weight_rows(flat).where(F.col("value").isNotNull())
    return merge_category_values(published)


def merge_category_values(published: DataFrame) -> DataFrame:
    """Newest published rate and weight per (panel, name, month) among the given rows."""
    order = F.struct("fetched_at", "fetch_id", (-F.col("source_pos")).alias("neg_pos"))
    pick = F.struct("value", "fetch_id", "fetched_at", "source_pos")
    is_rate = F.col("variable_id") == RATE_VARIABLE
    is_weight = F.col("variable_id") == WEIGHT_VARIABLE
    merged = published.groupBy("panel_id", "category_name", "period").agg(
        F.max_by(pick, F.when(is_rate, order)).alias("_r"),
        F.max_by(pick, F.when(is_weight, order)).alias("_w"),
    )
    return merged.select(
        "panel_id", "category_name", "period",
        F.col("_r.value").alias("rate"), F.col("_w.value").alias("weight"),
        F.col("_r.fetch_id").alias("rate_fetch_id"), F.col("_w.fetch_id").alias("weight_fetch_id"),
        F.col("_r.fetched_at").alias("rate_fetched_at"),
        F.col("_w.fetched_at").alias("weight_fetched_at"),
        F.col("_r.source_pos").alias("rate_source_pos"),
        F.col("_w.source_pos").alias("weight_source_pos"),
    )
