"""Publishing of all reports in a lasting store, which each run brings up to date.

``store/<report>`` holds a table per report, ``store/observations`` the observations that they share, and
``store/published`` lists what is current. A run works on the panels whose newest fetches have changed since they
were published; they are found by fetch ids, without reading a body. It adds one *edition* of those panels to
every table, and lists it last. Readers follow the list, so a run that fails changes nothing, and what an edition
replaces or withdraws is out of sight at once. A run that finds nothing new writes nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.operators.basket import top_contributions
from pricelens.plans import families as fam
from pricelens.plans import headline as hd
from pricelens.sources.cube_feed import current_cube
from pricelens.sources.fetches import newest_fetch_ids
from pricelens.sources.folders import folder_names
from pricelens.sources.series_feed import current_observations
from pricelens.sources.stored_observations import stored_observations, write_observations
from pricelens.sources.tables import read_catalog, read_cube_fetches, read_series_fetches, read_targets

CARDS = "headline_kpis"
PUBLISHED = "published"
#: The column with the month that a report's rows speak of, where it isn't ``period``.
PERIOD_COLUMNS = {
    "headline_annual": None,
    "classification_snapshot": "rate_period",
    "core_snapshot": "rate_period",
    "diffusion_summary": "current_period",
}
LISTING = "report string, panel_id string, status string, n_rows bigint, last_period date"
#: After so many editions the next one holds all panels, and readers begin with it.
EDITIONS_BETWEEN_FULL = 64
FULL = "-full"


def publish_reports(spark: SparkSession, root: str, store: str) -> DataFrame:
    """Bring the reports in ``store`` up to date and list, per report and panel, what it holds.

    A panel without a headline card is withheld: none of its reports is published.
    """
    store = store.rstrip("/")
    fetches, cube_fetches = read_series_fetches(spark, root), read_cube_fetches(spark, root)
    catalog, targets = read_catalog(spark, root), read_targets(spark, root)
    inputs = _inputs(fetches, cube_fetches, [catalog, targets])
    full = len(_editions(spark, store)) >= EDITIONS_BETWEEN_FULL
    known = _current(spark, store).select("panel_id", F.col("inputs").alias("known")).distinct()
    changed = inputs.join(known, "panel_id", "left").where(F.lit(full) | ~F.col("inputs").eqNullSafe(F.col("known")))
    if not changed.isEmpty():
        edition = f"{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S%fZ}{FULL if full else ''}"
        panels = _added(changed.select("panel_id", "inputs"), store, "panels", edition)
        of_panels = lambda rows: rows.join(panels, "panel_id", "left_semi")
        location = f"{store}/observations/{edition}"
        write_observations(current_observations(of_panels(fetches), catalog), location)
        with stored_observations(spark, location) as observations:
            reports = reports_of(observations, catalog, targets)
            reports["top_contributions"] = top_contributions(current_cube(of_panels(cube_fetches)))
            cards = _added(reports.pop(CARDS), store, CARDS, edition)
            written = {CARDS: cards} | {
                name: _added(rows.join(cards, "panel_id", "left_semi"), store, name, edition)
                for name, rows in reports.items()
            }
        _added(_listing(written, panels), store, PUBLISHED, edition)
    return _current(spark, store).join(inputs, "panel_id", "left_semi").drop("inputs", "edition")


def read_report(spark: SparkSession, store: str, report: str) -> DataFrame:
    """The current rows of one report, such as ``headline_12m``, for all panels that it is published for."""
    store = store.rstrip("/")
    current = _current(spark, store).where((F.col("report") == report) & (F.col("status") == "published"))
    rows = spark.read.parquet(*[f"{store}/{report}/{edition}" for edition in _editions(spark, store)])
    return rows.join(current, ["panel_id", "edition"], "left_semi").drop("edition")


def reports_of(observations: DataFrame, catalog: DataFrame, targets: DataFrame) -> dict[str, DataFrame]:
    """Every report that is made of observations. Each is keyed by the panel, so none shuffles bucketed ones."""
    return {
        CARDS: hd.headline_kpis(observations),
        "headline_monthly": hd.headline_monthly(observations),
        "headline_12m": hd.headline_12m(observations, targets),
        "headline_annual": hd.headline_annual(observations),
        "headline_recent": hd.headline_recent(observations),
        "classification_trends": fam.classification_trends(observations, catalog),
        "classification_snapshot": fam.classification_snapshot(observations, catalog),
        "core_trends": fam.core_trends(observations),
        "core_snapshot": fam.core_snapshot(observations, catalog),
        "diffusion_trend": hd.diffusion_trend(observations),
        "diffusion_summary": hd.diffusion_summary(observations),
    }


def _inputs(fetches: DataFrame, cube_fetches: DataFrame, shared: list[DataFrame]) -> DataFrame:
    """A digest per panel of what its reports are made of: its newest fetches, the catalog and the targets."""
    digest = lambda *columns: F.sum(F.xxhash64(*columns).cast("decimal(38,0)"))
    tables = "/".join(str(table.agg(digest(*table.columns)).first()[0]) for table in shared)
    newest = newest_fetch_ids(fetches, ["panel_id", "code"]).union(
        newest_fetch_ids(cube_fetches, ["panel_id"]).select("panel_id", F.lit(None), "fetch_id")
    )
    return newest.groupBy("panel_id").agg(
        F.concat_ws("/", digest("code", "fetch_id").cast("string"), F.lit(tables)).alias("inputs")
    )


def _added(rows: DataFrame, store: str, table: str, edition: str) -> DataFrame:
    """Add an edition's rows to a table of the store; the rows as they were written."""
    location = f"{store}/{table}/{edition}"
    rows.withColumn("edition", F.lit(edition)).write.parquet(location)
    return rows.sparkSession.read.parquet(location).drop("edition")


def _editions(spark: SparkSession, store: str) -> list[str]:
    """The listed editions, from the last full one on."""
    names = sorted(name for name, whole in folder_names(spark, f"{store}/{PUBLISHED}").items() if whole)
    return names[max((i for i, name in enumerate(names) if name.endswith(FULL)), default=0):]


def _current(spark: SparkSession, store: str) -> DataFrame:
    """The newest listing of each report and panel."""
    schema = f"{LISTING}, inputs string, edition string"
    editions = _editions(spark, store)
    if not editions:
        return spark.createDataFrame([], schema)
    listed = spark.read.schema(schema).parquet(*[f"{store}/{PUBLISHED}/{edition}" for edition in editions])
    newest = F.max_by(F.struct(*[c for c in listed.columns if c not in ("report", "panel_id")]), "edition")
    return listed.groupBy("report", "panel_id").agg(newest.alias("newest")).select("report", "panel_id", "newest.*")


def _listing(reports: dict[str, DataFrame], panels: DataFrame) -> DataFrame:
    held = None
    for name, rows in reports.items():
        period = PERIOD_COLUMNS.get(name, "period")
        last = F.max(period) if period else F.lit(None).cast("date")
        counted = rows.groupBy(F.lit(name).alias("report"), "panel_id").agg(
            F.count("*").alias("n_rows"), last.alias("last_period")
        )
        held = counted if held is None else held.unionByName(counted)
    shown = reports[CARDS].select("panel_id", F.lit(True).alias("shown"))
    expected = panels.join(shown, "panel_id", "left").select(
        F.explode(F.array(*map(F.lit, reports))).alias("report"), "panel_id", "shown", "inputs"
    )
    status = F.when(F.col("shown").isNull(), "withheld").when(F.col("n_rows").isNull(), "empty").otherwise("published")
    return expected.join(held, ["report", "panel_id"], "left").select(
        "report", "panel_id", status.alias("status"), F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_rows"),
        "last_period", "inputs",
    )
