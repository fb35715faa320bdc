"""Monitoring of the flat-series feed: failures, late landings and revisions between fetches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricelens.functions.columns import rounded, utc_month
from pricelens.sources.fetches import dedupe_fetches, single_fetches
from pricelens.sources.series_feed import parse_fetch_bodies, rows_where, series_rows
from pricelens.sources.tables import shared_checkpoint_folder

SOURCE = ("panel_id", "code")
DAY_MICROS = 86_400_000_000


def fetch_failure_rates(fetches: DataFrame) -> DataFrame:
    """Per panel and UTC fetch month: fetches, timeouts, error responses and unusable payloads.

    Copies are removed after parsing, so no body is shuffled.
    """
    columns = ["fetch_id", "panel_id", "fetched_at", "http_status", "reason"]
    parsed = dedupe_fetches(rows_where(parse_fetch_bodies(fetches), F.lit(True), columns))
    status = F.col("http_status")
    counts = parsed.groupBy("panel_id", utc_month("fetched_at").alias("month")).agg(
        F.count(F.lit(1)).alias("n_fetches"),
        F.count_if(status.isNull()).alias("n_timeouts"),
        F.count_if(status.isNotNull() & (status != 200)).alias("n_http_errors"),
        F.count_if(F.col("reason").isNotNull()).alias("n_unusable"),
    )
    return counts.withColumn("unusable_share", F.col("n_unusable") / F.col("n_fetches"))


def _day(ts: str) -> Column:
    """Whole days since the epoch of a timestamp (UTC): the chunk of the running maxima below."""
    return F.floor(F.unix_micros(F.col(ts)) / F.lit(DAY_MICROS)).cast("long")


def earlier_max(
    df: DataFrame, key: Sequence[str], chunk: str, frame_order: Sequence[str],
    value: Column, by_range: bool,
) -> DataFrame:
    """Add ``_earlier``: the greatest ``value`` among rows of the same key that come strictly
    before each row in ``frame_order``.

    A whole key never meets in one task: the running maximum is taken per (key, chunk) with a
    window, and the maximum of all earlier chunks comes from a carry table with one row per
    (key, chunk). Chunks must follow the order (every row of an earlier chunk comes first).
    ``by_range`` excludes rows tied on the (single, numeric) order column.
    """
    local = Window.partitionBy(*key, chunk).orderBy(*frame_order)
    local = (
        local.rangeBetween(Window.unboundedPreceding, -1)
        if by_range
        else local.rowsBetween(Window.unboundedPreceding, -1)
    )
    with_local = df.withColumn("_value", value).withColumn("_local", F.max("_value").over(local))
    chunks = with_local.groupBy(*key, chunk).agg(F.max("_value").alias("_chunk_max"))
    carry = chunks.select(
        *key,
        chunk,
        F.max("_chunk_max")
        .over(Window.partitionBy(*key).orderBy(chunk).rowsBetween(Window.unboundedPreceding, -1))
        .alias("_carry"),
    )
    joined = with_local.join(carry, [*key, chunk], "left")
    return joined.withColumn("_earlier", F.greatest("_local", "_carry")).drop(
        "_local", "_carry", "_value"
    )


def out_of_order_fetches(fetches: DataFrame) -> DataFrame:
    """Fetches that landed after a newer fetch of the same source had already landed.

    In landing order, the greatest (fetched_at, fetch_id) among fetches that landed strictly
    earlier is a running maximum; a fetch is out of order when that maximum is newer than itself,
    and that maximum is the newest such fetch. Only narrow key columns are involved, chunked by
    landing day so that a busy source is spread over many tasks.
    """
    narrow = dedupe_fetches(fetches.select("fetch_id", *SOURCE, "fetched_at", "landed_at"))
    keys = narrow.select(
        "fetch_id", *SOURCE, "fetched_at", "landed_at",
        F.unix_micros("landed_at").alias("_landed_us"), _day("landed_at").alias("_day"),
    )
    with_earlier = earlier_max(
        keys, SOURCE, "_day", ["_landed_us"], F.struct("fetched_at", "fetch_id"), by_range=True
    )
    flagged = with_earlier.where(
        F.col("_earlier").isNotNull() & (F.col("_earlier") > F.struct("fetched_at", "fetch_id"))
    )
    lateness = (F.unix_micros("landed_at") - F.unix_micros("fetched_at")) / F.lit(1_000_000.0)
    return flagged.select(
        "fetch_id", *SOURCE, "fetched_at", "landed_at",
        F.col("_earlier.fetch_id").alias("newer_fetch_id"),
        lateness.alias("lateness_seconds"),
    )


def series_revisions(fetches: DataFrame) -> DataFrame:
    """Months whose value changed between consecutive usable fetches of one source.

    Usable fetches are parsed once and written to the shared checkpoint folder (both sides of the
    comparison read them). Each fetch finds its predecessor among the source's usable fetches
    with a running maximum chunked by fetch day, then meets the predecessor's values in a join
    keyed by fetch id; the two bodies are compared row-locally as period maps.
    """
    shared_checkpoint_folder(fetches.sparkSession)
    parsed = parse_fetch_bodies(single_fetches(fetches))
    usable = rows_where(
        parsed, F.col("reason").isNull(), ["fetch_id", *SOURCE, "fetched_at", "kept"]
    ).checkpoint()
    keys = usable.select("fetch_id", *SOURCE, "fetched_at", _day("fetched_at").alias("_day"))
    chain = earlier_max(
        keys, SOURCE, "_day", ["fetched_at", "fetch_id"], F.struct("fetched_at", "fetch_id"),
        by_range=False,
    ).select("fetch_id", F.col("_earlier.fetch_id").alias("prev_fetch_id"))
    previous = usable.select(
        F.col("fetch_id").alias("prev_fetch_id"),
        F.map_from_entries(F.col("kept")).alias("prev_values"),
    )
    pairs = usable.join(chain.where(F.col("prev_fetch_id").isNotNull()), "fetch_id").join(
        previous, "prev_fetch_id"
    )
    rows = pairs.select(
        *SOURCE, "fetch_id", "fetched_at", "prev_fetch_id", "prev_values", F.inline("kept")
    ).withColumn("old_value", F.col("prev_values")[F.col("period")])
    return rows.where(
        F.col("old_value").isNotNull() & (F.col("old_value") != F.col("value"))
    ).select(
        *SOURCE, "period", "fetch_id", "fetched_at", "prev_fetch_id", "old_value",
        F.col("value").alias("new_value"),
        (F.col("value") - F.col("old_value")).alias("revision"),
    )


def feed_skew_profile(feeds: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """Landed rows, fetches and body bytes of every source of the given feeds, to size partitions from.

    ``feeds`` maps a feed's name to its landed table and the column that names a panel's source. Copies count as
    often as they landed. Rows are counted per fetch first, so a busy source is never counted by one task.
    """
    sources = None
    for feed, (fetches, code) in feeds.items():
        per_fetch = fetches.groupBy("panel_id", F.col(code).alias("code"), "fetch_id").agg(
            F.count("*").alias("n_rows"),
            F.sum(F.coalesce(F.octet_length("body"), F.lit(0))).alias("body_bytes"),
        )
        counted = per_fetch.groupBy(F.lit(feed).alias("feed"), "panel_id", "code").agg(
            F.sum("n_rows").alias("n_rows"), F.count("*").alias("n_fetches"), F.sum("body_bytes").alias("body_bytes")
        )
        sources = counted if sources is None else sources.unionByName(counted)
    landed = None
    for feed, (fetches, _) in feeds.items():
        rows = fetches.agg(F.count("*").alias("feed_rows")).withColumn("feed", F.lit(feed))
        landed = rows if landed is None else landed.unionByName(rows)
    panel = Window.partitionBy("feed", "panel_id")
    return sources.join(landed, "feed").select(
        "feed", "panel_id", "code", "n_rows", "n_fetches", "body_bytes",
        F.sum("n_rows").over(panel).alias("panel_rows"),
        (F.col("n_rows") / F.col("feed_rows")).alias("row_share"),
    )


def first_release_reliability(fetches: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per catalog series: how often and how far the first published value of a month was revised in the end.

    Months that a source's first usable fetch already held are left out, as their first release wasn't seen.
    """
    order = F.struct("fetched_at", "fetch_id")
    rows = series_rows(fetches).join(catalog.select("code", "series_id"), "code")
    months = rows.groupBy("panel_id", "series_id", "period").agg(
        F.min(order).alias("since"), F.min_by("value", order).alias("first"), F.max_by("value", order).alias("final")
    )
    seen = F.col("since") > F.min("since").over(Window.partitionBy("panel_id", "series_id"))
    revised = months.withColumn("seen", seen).where("seen").withColumn("revision", F.col("final") - F.col("first"))
    size = F.abs("revision")
    return revised.groupBy("series_id").agg(
        F.count("*").alias("n_months"), F.count_if(F.col("final") != F.col("first")).alias("n_revised"),
        rounded(F.avg("revision")).alias("mean_revision"), rounded(F.avg(size)).alias("mean_abs_revision"),
        rounded(F.max(size)).alias("max_abs_revision"),
    )
