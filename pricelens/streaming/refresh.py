"""Structured Streaming jobs that keep the derived tables current as fetches land.

Fetches are read as a file stream; ``foreachBatch`` adds what a micro-batch brings to tables under one store
folder, which are merged on reading (:mod:`pricelens.streaming.changes`). The newest fetch of a source or panel
counts, by (fetched_at, fetch_id), so the order in which fetches land doesn't matter, and neither does a batch
that is run again after a failure. The stream checkpoint records which batches are done. No body is kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pricelens.operators.basket import RANKING_COLUMNS, top_contributions
from pricelens.plans.headline import DIFFUSION, HEADLINE, headline_kpis
from pricelens.sources.cube_feed import (
    CUBE_COLUMNS,
    RATE_VARIABLE,
    WEIGHT_VARIABLE,
    category_rate_history,
    flatten_cube_bodies,
    merge_category_values,
    rate_and_weight_rows,
)
from pricelens.sources.fetches import newest_fetches
from pricelens.sources.series_feed import (
    OBSERVATION_COLUMNS,
    head_summary,
    merge_observation_history,
    observations_from_heads,
    panel_partitions,
    parse_fetch_bodies,
    status_from_summary,
)
from pricelens.streaming.changes import CHANGE, ChangeTable, newest_of

CATEGORY_HISTORY_COLUMNS = (
    "panel_id", "category_name", "period", "rate", "weight", "rate_fetch_id", "weight_fetch_id",
)


class SeriesRefresh:
    """Keeps the newest fetch of every source, parsed, and the headline cards of every panel.

    The observations and the status are read from the parsed fetches. Cards are made anew for the panels whose
    headline or diffusion series a batch brings.
    """

    def __init__(self, catalog: DataFrame, store: str):
        self.catalog = catalog
        self.sources = ChangeTable(
            f"{store}/series_sources",
            "panel_id string, code int, fetch_id bigint, fetched_at timestamp, reason string, n_dropped bigint, "
            "kept array<struct<period:date,value:double>>",
            newest_of("panel_id", "code"),
        )
        card = headline_kpis(self.observations(catalog.sparkSession.createDataFrame([], self.sources.schema)))
        self.cards = ChangeTable(
            f"{store}/headline_kpis", f"panel_id string, card {card.schema.simpleString()}",
            newest_of("panel_id", order=(CHANGE,)),
        )

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        spark = batch.sparkSession
        columns = ["panel_id", "code", "fetch_id", "fetched_at", "body"]
        heads = parse_fetch_bodies(newest_fetches(batch.select(*columns), ["panel_id", "code"]))
        self.sources.append(heads.select("panel_id", "code", "fetch_id", "fetched_at", "reason", "n_dropped", "kept"))

        shown = self.catalog.where(F.col("family").isin(HEADLINE, DIFFUSION)).select("code")
        touched = batch.join(shown, "code", "left_semi").select("panel_id").distinct()
        sources = self.sources.read(spark).join(shown, "code", "left_semi").join(touched, "panel_id", "left_semi")
        cards = headline_kpis(self.observations(sources))
        cards = cards.select("panel_id", F.struct(*cards.columns).alias("card"))
        # A panel that has no card any more gets a null one.
        self.cards.append(touched.join(cards, "panel_id", "left"))

    def observations(self, sources: DataFrame) -> DataFrame:
        return observations_from_heads(sources, self.catalog, panel_partitions(sources)).select(*OBSERVATION_COLUMNS)

    def current_observations(self, spark: SparkSession) -> DataFrame:
        return self.observations(self.sources.read(spark))

    def series_status(self, spark: SparkSession) -> DataFrame:
        return status_from_summary(head_summary(self.sources.read(spark)), self.catalog)

    def headline_kpis(self, spark: SparkSession) -> DataFrame:
        return self.cards.read(spark).where("card is not null").select("card.*")


class CubeRefresh:
    """Keeps the contribution ranking of each panel's newest cube fetch; a failed fetch has an empty one."""

    def __init__(self, store: str):
        empty = "panel_id string, fetch_id bigint, variable_id string, category_id string, category_name string, " \
            "period date, value double, source_pos bigint"
        spark = SparkSession.active()
        row = top_contributions(spark.createDataFrame([], empty).select(*CUBE_COLUMNS)).select(*RANKING_COLUMNS)
        self.rankings = ChangeTable(
            f"{store}/contributions",
            f"panel_id string, fetch_id bigint, fetched_at timestamp, ranking array<{row.schema.simpleString()}>",
            newest_of("panel_id"),
        )

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        heads = newest_fetches(batch.select("panel_id", "fetch_id", "fetched_at", "body"), ["panel_id"])
        cube = rate_and_weight_rows(flatten_cube_bodies(heads, "fetch_id", "panel_id")).select(*CUBE_COLUMNS)
        rankings = top_contributions(cube).groupBy("panel_id").agg(
            F.collect_list(F.struct(*RANKING_COLUMNS)).alias("ranking")
        )
        self.rankings.append(heads.drop("body").join(rankings, "panel_id", "left"))

    def top_contributions(self, spark: SparkSession) -> DataFrame:
        return self.rankings.read(spark).select(F.inline("ranking"))


class CategoryHistoryRefresh:
    """Keeps published rates and weights by (panel, exact name, month), the newest fetch winning."""

    def __init__(self, store: str):
        self.history = ChangeTable(
            f"{store}/category_history",
            "panel_id string, category_name string, period date, rate double, weight double, "
            "rate_fetch_id bigint, weight_fetch_id bigint, rate_fetched_at timestamp, "
            "weight_fetched_at timestamp, rate_source_pos bigint, weight_source_pos bigint",
            _merged_categories,
        )

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        if not batch.isEmpty():
            self.history.append(category_rate_history(batch))

    def category_rate_history(self, spark: SparkSession) -> DataFrame:
        return self.history.read(spark).select(*CATEGORY_HISTORY_COLUMNS)


def _merged_categories(rows: DataFrame) -> DataFrame:
    fields = ("fetch_id", "fetched_at", "source_pos")
    sides = [
        F.struct(
            F.lit(variable).alias("variable_id"), F.col(side).alias("value"),
            *[F.col(f"{side}_{f}").alias(f) for f in fields],
        )
        for side, variable in (("rate", RATE_VARIABLE), ("weight", WEIGHT_VARIABLE))
    ]
    values = rows.select("panel_id", "category_name", "period", F.inline(F.array(*sides)))
    return merge_category_values(values.where(F.col("value").isNotNull())).withColumn(CHANGE, F.lit(None).cast("long"))


class ObservationHistoryRefresh:
    """Keeps the month-level history: each (panel, series, month) has the value of the newest fetch
    (fetched_at, then fetch_id) that reported it."""

    def __init__(self, catalog: DataFrame, store: str):
        self.catalog = catalog
        self.history = ChangeTable(
            f"{store}/observation_history",
            "panel_id string, series_id string, period date, value double, fetch_id bigint, fetched_at timestamp",
            newest_of("panel_id", "series_id", "period"),
        )

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        if not batch.isEmpty():
            self.history.append(merge_observation_history(batch, self.catalog))

    def merge_observation_history(self, spark: SparkSession) -> DataFrame:
        return self.history.read(spark).drop(CHANGE)


def start_refresh(
    fetch_stream: DataFrame,
    handler,
    checkpoint_location: str,
    trigger: dict | None = None,
    name: str | None = None,
) -> StreamingQuery:
    """Start a refresh job: ``handler`` adds each micro-batch to its tables.

    ``trigger`` defaults to ``{"processingTime": "15 minutes"}``; pass ``{"availableNow": True}``
    to process what has landed and stop.
    """
    writer = (
        fetch_stream.writeStream.foreachBatch(handler)
        .option("checkpointLocation", checkpoint_location)
        .trigger(**(trigger or {"processingTime": "15 minutes"}))
    )
    if name:
        writer = writer.queryName(name)
    return writer.start()
