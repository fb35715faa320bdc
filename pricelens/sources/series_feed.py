"""Flat-series feed: landed JSON bodies to typed monthly observations.

A good body is a JSON array of ``{"data": "dd/mm/yyyy", "valor": "x.xx"}`` objects holding the
whole history of one series. Validation is per fetch and runs row-locally with higher-order
functions over the parsed array (``exists``, ``transform``, ``filter``), so parsing needs no
shuffle: a fetch is rejected whole when its body is not an array of objects, when any date is
unusable, or when two kept entries fall in one month; entries whose value is unusable are dropped.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelens.functions.columns import parse_decimal, parse_month
from pricelens.sources.fetches import dedupe_fetches, newest_fetches, parse_json_array, single_fetches

# Declared payload schema; bodies are never read with an inferred schema.
SERIES_PAYLOAD_SCHEMA = "array<struct<data:string, valor:string>>"

# Reasons a fetch gives no rows, in the order they are checked.
FAILED, BAD_DATE, DUPLICATE_MONTH, EMPTY = "failed", "bad_date", "duplicate_month", "empty"

#: Panels that one task holds on average. Reports sort a panel's rows several times, which takes up to 4 MB for each.
PANELS_PER_TASK = 100

OBSERVATION_COLUMNS = ("panel_id", "series_id", "family", "code", "period", "value")
STATUS_COLUMNS = (
    "panel_id", "code", "series_id", "status", "fetch_id", "fetched_at", "n_values", "n_dropped",
    "last_period",
)


def with_entries(fetches: DataFrame) -> DataFrame:
    """Add ``entries``: each body is parsed once, in its own projection, which the optimizer
    keeps apart because the parse is expensive and used several times downstream."""
    parsed = fetches.withColumn("_parsed", parse_json_array("body", SERIES_PAYLOAD_SCHEMA))
    p = F.col("_parsed.items")
    ok = p.isNotNull() & ~F.exists(p, lambda e: e.isNull())
    return parsed.withColumn("entries", F.when(ok, p)).drop("_parsed")


def parse_fetch_bodies(fetches: DataFrame) -> DataFrame:
    """Add ``entries``, ``kept`` (array of period/value), ``n_dropped`` and ``reason``.

    ``reason`` is null for a usable fetch, else one of failed, bad_date, duplicate_month, empty.
    """
    typed = with_entries(fetches).withColumn(
        "_typed",
        F.transform(
            "entries",
            lambda x: F.struct(
                parse_month(x["data"]).alias("period"), parse_decimal(x["valor"]).alias("value")
            ),
        ),
    )
    e, t = F.col("entries"), F.col("_typed")
    with_kept = typed.withColumn("kept", F.filter(t, lambda x: x["value"].isNotNull()))
    kept = F.col("kept")
    bad_date = F.exists(t, lambda x: x["period"].isNull())
    repeated_month = F.size(F.array_distinct(F.transform(kept, lambda x: x["period"]))) < F.size(kept)
    reason = (
        F.when(e.isNull(), F.lit(FAILED))
        .when(bad_date, F.lit(BAD_DATE))
        .when(repeated_month, F.lit(DUPLICATE_MONTH))
        .when(F.size(kept) == 0, F.lit(EMPTY))
    )
    n_dropped = F.when(e.isNull(), F.lit(0)).otherwise(F.size(e) - F.size(kept)).cast("long")
    return with_kept.select(
        *[c for c in with_kept.columns if c != "_typed"],
        reason.alias("reason"),
        n_dropped.alias("n_dropped"),
    )


def explode_kept(parsed: DataFrame, *keep: str) -> DataFrame:
    """One row per kept entry of each usable fetch.

    The usable test sits inside an outer generator and the empty rows are dropped after it: a
    filter there cannot be pushed below the parsing projection, which would parse every body
    again (a plain generator makes the optimizer infer such a filter).
    """
    usable = F.when(F.col("reason").isNull(), F.col("kept"))
    return parsed.select(*keep, F.inline_outer(usable)).where(F.col("value").isNotNull())


def rows_where(df: DataFrame, condition, columns: list[str]) -> DataFrame:
    """Rows meeting ``condition`` with the given columns (the first one never null).

    Used on parsed fetches: the condition sits in an outer generator, so the optimizer cannot
    push it below the parsing projection and parse every body again.
    """
    picked = F.when(condition, F.array(F.struct(*columns)))
    return df.select(F.inline_outer(picked)).where(F.col(columns[0]).isNotNull())


def parse_series_payloads(fetches: DataFrame) -> DataFrame:
    """Typed monthly rows of every landed fetch: ``fetch_id, panel_id, code, fetched_at, period,
    value``. Fetches that give no rows are listed by :func:`quarantined_series_fetches`."""
    return series_rows(single_fetches(fetches))


def series_rows(fetches: DataFrame) -> DataFrame:
    """Like :func:`parse_series_payloads`, but a fetch that landed twice gives its rows twice."""
    return explode_kept(parse_fetch_bodies(fetches), "fetch_id", "panel_id", "code", "fetched_at")


def quarantined_series_fetches(fetches: DataFrame) -> DataFrame:
    """Fetches that give no rows, with the reason: failed, bad_date, duplicate_month or empty.

    Copies are removed after parsing, so no body is shuffled.
    """
    columns = ["fetch_id", "panel_id", "code", "fetched_at", "landed_at", "http_status", "reason"]
    return dedupe_fetches(rows_where(parse_fetch_bodies(fetches), F.col("reason").isNotNull(), columns))


def source_heads(fetches: DataFrame) -> DataFrame:
    """The newest fetch of every source (panel_id, code), parsed; failed ones included."""
    cols = ["fetch_id", "panel_id", "code", "fetched_at", "body"]
    heads = newest_fetches(fetches.select(*cols), ["panel_id", "code"])
    return parse_fetch_bodies(heads)


def panel_partitions(rows: DataFrame) -> int:
    """Number of partitions for the panels of ``rows``, so that a task holds about ``PANELS_PER_TASK`` at most.

    Left to itself, Spark sizes partitions by their compressed bytes. Observations compress so well that a few
    MB of them take hundreds in memory. Counting runs a job that reads the column ``panel_id`` alone.
    """
    panels = rows.agg(F.approx_count_distinct("panel_id")).first()[0]
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return max(1, min(panels, cores), math.ceil(panels / PANELS_PER_TASK))


def observations_from_heads(heads: DataFrame, catalog: DataFrame, partitions: int) -> DataFrame:
    """Observations of parsed source heads whose code is in the catalog, in so many partitions.

    The result is hash-partitioned by ``panel_id``: every per-panel and per-series report
    (windows and aggregates keyed by the panel) then runs without another shuffle, and a panel
    holds at most one history per catalog series, however many fetches it had.
    """
    cat = catalog.select("code", "series_id", "family")
    rows = explode_kept(heads.join(cat, "code"), "panel_id", "series_id", "family", "code")
    return rows.repartition(partitions, "panel_id")


def current_observations(fetches: DataFrame, catalog: DataFrame) -> DataFrame:
    """Current monthly observations: each source's newest fetch replaces its history whole."""
    observations = observations_from_heads(source_heads(fetches), catalog, panel_partitions(fetches))
    return observations.select(*OBSERVATION_COLUMNS)


def observations_as_of(fetches: DataFrame, catalog: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Current observations as the landed table held them at ``as_of`` (by ``landed_at``)."""
    return current_observations(fetches.where(F.col("landed_at") <= F.lit(as_of)), catalog)


def since(observations: DataFrame, start: dt.date = dt.date(2015, 1, 1)) -> DataFrame:
    """Observations from the first day of ``start``'s month onward."""
    first = dt.date(start.year, start.month, 1)
    return observations.where(F.col("period") >= F.lit(first))


HEAD_SUMMARY_COLUMNS = (
    "panel_id", "code", "fetch_id", "fetched_at", "reason", "n_dropped", "n_kept", "max_period",
)


def head_summary(heads: DataFrame) -> DataFrame:
    """What the status needs of each parsed source head, without its body or entries."""
    usable = F.col("reason").isNull()
    return heads.select(
        "panel_id",
        "code",
        "fetch_id",
        "fetched_at",
        "reason",
        "n_dropped",
        F.when(usable, F.size("kept")).otherwise(0).cast("long").alias("n_kept"),
        F.when(usable, F.array_max(F.transform("kept", lambda x: x["period"]))).alias(
            "max_period"
        ),
    )


def status_from_summary(
    summary: DataFrame, catalog: DataFrame, panels: DataFrame | None = None
) -> DataFrame:
    """Per panel and catalog series, plus fetched codes absent from the catalog: the status of the
    newest fetch (unlisted, missing, failed, bad_date, duplicate_month, empty or ok).

    ``summary`` holds one :func:`head_summary` row per source; ``panels`` (one ``panel_id``
    column) defaults to the panels of ``summary``.
    """
    # The result holds every panel with every catalog series, so this product is as large as the result.
    expected = (
        (summary if panels is None else panels).select("panel_id")
        .distinct()
        .crossJoin(catalog.select(F.col("code").cast("int").alias("code"), "series_id"))
        .withColumn("listed", F.lit(True))
    )
    both = expected.join(summary, ["panel_id", "code"], "full_outer")
    status = (
        F.when(F.col("listed").isNull(), F.lit("unlisted"))
        .when(F.col("fetch_id").isNull(), F.lit("missing"))
        .otherwise(F.coalesce(F.col("reason"), F.lit("ok")))
    )
    ok = status == "ok"
    return both.select(
        "panel_id",
        "code",
        "series_id",
        status.alias("status"),
        "fetch_id",
        "fetched_at",
        F.when(ok, F.col("n_kept")).otherwise(F.lit(0)).cast("long").alias("n_values"),
        F.when(F.col("fetch_id").isNotNull(), F.col("n_dropped")).cast("long").alias("n_dropped"),
        F.when(ok, F.col("max_period")).alias("last_period"),
    )


def series_status(fetches: DataFrame, catalog: DataFrame) -> DataFrame:
    summary = head_summary(source_heads(fetches))
    return status_from_summary(summary, catalog, fetches.select("panel_id"))


def merge_observation_history(fetches: DataFrame, catalog: DataFrame) -> DataFrame:
    """Month-level history: each month keeps the value of the newest fetch that reported it.

    One aggregation keyed by (panel, series, month) with map-side partial combine. Copies of a fetch
    give the same values, so they need not be removed first.
    """
    rows = series_rows(fetches)
    cat = catalog.select("code", "series_id")
    return (
        rows.join(cat, "code")
        .groupBy("panel_id", "series_id", "period")
        .agg(
            F.max_by(
                F.struct("value", "fetch_id", "fetched_at"), F.struct("fetched_at", "fetch_id")
            ).alias("_w")
        )
        .select("panel_id", "series_id", "period", "_w.value", "_w.fetch_id", "_w.fetched_at")
    )


def date_text_counts(fetches: DataFrame) -> DataFrame:
    """Every distinct date text of array bodies with its month and number of entries."""
    entries = with_entries(single_fetches(fetches)).select(F.explode_outer("entries").alias("e"))
    return (
        entries.where(F.col("e.data").isNotNull())
        .groupBy(F.col("e.data").alias("data_text"))
        .agg(F.count(F.lit(1)).alias("n_entries"))
        .select("data_text", parse_month("data_text").alias("period"), "n_entries")
    )


def value_text_counts(fetches: DataFrame) -> DataFrame:
    """Every distinct value text of array bodies (null included) with its number."""
    entries = with_entries(single_fetches(fetches)).select(F.explode_outer("entries").alias("e"))
    return (
        entries.where(F.col("e").isNotNull()).groupBy(F.col("e.valor").alias("valor_text"))
        .agg(F.count(F.lit(1)).alias("n_entries"))
        .select("valor_text", parse_decimal("valor_text").alias("value"), "n_entries")
    )
