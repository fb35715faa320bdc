"""Vintages: every value that a month ever had, with the span of time in which it was current."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricelens.sources.feed_monitor import DAY_MICROS, SOURCE, earlier_max
from pricelens.sources.fetches import single_fetches
from pricelens.sources.series_feed import parse_fetch_bodies


def current_spans(fetches: DataFrame) -> DataFrame:
    """``fetch_id``, ``valid_from`` and ``valid_to`` of every fetch that was ever its source's newest.

    A fetch takes over when it lands, if no newer one (by ``fetched_at``, then ``fetch_id``) has landed by then.
    Only narrow columns are involved, chunked by landing day, so a busy source is spread over many tasks.
    """
    newest = F.max(F.struct("fetched_at", "fetch_id")).alias("newest")
    landings = fetches.groupBy(*SOURCE, "landed_at").agg(newest).withColumn("at", F.unix_micros("landed_at"))
    day = F.floor(F.col("at") / F.lit(DAY_MICROS))
    taking_over = earlier_max(
        landings.withColumn("day", day), SOURCE, "day", ["at"], F.col("newest"), by_range=True
    ).where(F.col("_earlier").isNull() | (F.col("newest") > F.col("_earlier"))).drop("_earlier")
    # Backwards in time, the greatest of the negated moments before a row is the next landing.
    backwards = taking_over.withColumns({"at": -F.col("at"), "day": -F.col("day")})
    followed = earlier_max(backwards, SOURCE, "day", ["at"], F.col("at"), by_range=True)
    return followed.select(
        "newest.fetch_id", F.col("landed_at").alias("valid_from"),
        F.timestamp_micros(-F.col("_earlier")).alias("valid_to"),
    )


def unbroken_spans(rows: DataFrame, key: Sequence[str], content: Sequence[str]) -> DataFrame:
    """Join the spans of a key that follow each other without a gap and have equal ``content``."""
    order = Window.partitionBy(*key).orderBy("valid_from")
    same = [F.lag(c).over(order) == F.col(c) for c in content]
    goes_on = reduce(and_, same, F.lag("valid_to").over(order) == F.col("valid_from"))
    whole = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    begins = rows.withColumns({
        "_begins": ~F.coalesce(goes_on, F.lit(False)),
        "_before": F.lag("valid_to").over(order),
        "_last": F.last("valid_to").over(whole),
    }).where("_begins")
    # A span ends where the row before the next span's first one does.
    followed = F.lead("_begins").over(order).isNotNull()
    valid_to = F.when(followed, F.lead("_before").over(order)).otherwise(F.col("_last"))
    return begins.withColumn("valid_to", valid_to).drop("_begins", "_before", "_last")


def observation_vintages(fetches: DataFrame, catalog: DataFrame) -> DataFrame:
    """One row per panel, series, month and longest span of time in which the month kept one value.

    The rows with ``valid_from <= T`` and ``valid_to`` null or later than T are the observations as of T.

    Histories are shuffled as one row per year, not per month. Most years stay as they are from one fetch to the
    next, so equal ones are joined before their months are looked at.
    """
    bodies = single_fetches(fetches.select("fetch_id", "panel_id", "code", "body"))
    parsed = parse_fetch_bodies(
        bodies.join(catalog.select("code", "series_id"), "code").join(current_spans(fetches), "fetch_id")
    )
    kept = F.when(F.col("reason").isNull(), F.col("kept"))
    of_year = F.transform(
        F.array_distinct(F.transform(kept, lambda x: F.year(x["period"]))),
        lambda y: F.struct(y.alias("year"), F.filter(kept, lambda x: F.year(x["period"]) == y).alias("months")),
    )
    years = parsed.select("panel_id", "series_id", "valid_from", "valid_to", F.inline_outer(of_year)).where(
        F.col("year").isNotNull()
    )
    year = ["panel_id", "series_id", "year"]
    # Two plain arrays take less room than one of pairs.
    narrow = years.select(
        *year, "valid_from", "valid_to", F.col("months.period").alias("periods"), F.col("months.value").alias("values")
    ).repartition(*year)
    months = unbroken_spans(narrow, year, ["periods", "values"]).select(
        *year, "valid_from", "valid_to", F.inline(F.arrays_zip("periods", "values")).alias("period", "value")
    )
    return unbroken_spans(months, [*year, "period"], ["value"]).select(
        "panel_id", "series_id", "period", "value", "valid_from", "valid_to"
    )
