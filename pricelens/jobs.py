"""Ready-made jobs over a folder of landed tables: each takes ``(spark, root)`` and returns a
DataFrame (lazy, except the refresh jobs, which run their stream to completion first, and the
vintages and published reports, which are written first; those on observations count the panels).

``root`` is a folder holding ``series_fetches``, ``cube_fetches``, ``series_catalog`` and
``rate_targets`` as Parquet tables.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.functions.columns import hierarchy_level as level, level_code
from pricelens.operators import basket as bk
from pricelens.operators import category_comparison as cc
from pricelens.operators import core_inflation as ci
from pricelens.operators import panel as pn
from pricelens.operators import seasonal
from pricelens.operators import series as sr
from pricelens.plans import families as fam
from pricelens.plans import headline as hd
from pricelens.plans import publishing as pb
from pricelens.plans import regional as rg
from pricelens.plans import series_views as sv
from pricelens.sources import cube_feed as cf
from pricelens.sources import feed_monitor as fm
from pricelens.sources import series_feed as sf
from pricelens.sources import vintages as vt
from pricelens.sources.fetches import single_fetches
from pricelens.sources.tables import (
    CUBE_FETCH_SCHEMA,
    CUBE_FETCHES,
    SERIES_FETCH_COLUMNS,
    SERIES_FETCH_SCHEMA,
    SERIES_FETCHES,
    read_catalog,
    read_cube_fetches,
    read_series_fetches,
    read_targets,
    shared_checkpoint_folder,
)
from pricelens.streaming import refresh as rf

# Defaults of the parameterised jobs.
CUBE_AS_OF = dt.date(2026, 6, 30)
OBSERVATIONS_AS_OF = dt.datetime(2025, 6, 30, 23, 59, 59, tzinfo=dt.timezone.utc)
SINCE = dt.date(2015, 1, 1)


def observations(spark: SparkSession, root: str) -> DataFrame:
    return sf.current_observations(read_series_fetches(spark, root), read_catalog(spark, root))


def _cube(spark: SparkSession, root: str) -> DataFrame:
    return cf.current_cube(read_cube_fetches(spark, root))


# Landed fetches and parsing -------------------------------------------------------------------

def dedupe_fetches(spark, root):
    return single_fetches(read_series_fetches(spark, root)).select(*SERIES_FETCH_COLUMNS)


def parse_series_payloads(spark, root):
    return sf.parse_series_payloads(read_series_fetches(spark, root))


def current_observations(spark, root):
    return observations(spark, root)


def series_status(spark, root):
    return sf.series_status(read_series_fetches(spark, root), read_catalog(spark, root))


def quarantined_series_fetches(spark, root):
    return sf.quarantined_series_fetches(read_series_fetches(spark, root))


def parse_month(spark, root):
    return sf.date_text_counts(read_series_fetches(spark, root))


def parse_decimal(spark, root):
    return sf.value_text_counts(read_series_fetches(spark, root))


def merge_observation_history(spark, root):
    return sf.merge_observation_history(read_series_fetches(spark, root), read_catalog(spark, root))


def observations_as_of(spark, root, as_of: dt.datetime = OBSERVATIONS_AS_OF):
    return sf.observations_as_of(read_series_fetches(spark, root), read_catalog(spark, root), as_of)


def since_filter(spark, root, start: dt.date = SINCE):
    return sf.since(observations(spark, root), start)


def series_revisions(spark, root):
    return fm.series_revisions(read_series_fetches(spark, root))


def fetch_failure_rates(spark, root):
    return fm.fetch_failure_rates(read_series_fetches(spark, root))


def out_of_order_fetches(spark, root):
    return fm.out_of_order_fetches(read_series_fetches(spark, root))


def first_release_reliability(spark, root):
    return fm.first_release_reliability(read_series_fetches(spark, root), read_catalog(spark, root))


def series_skew_profile(spark, root):
    return fm.feed_skew_profile({
        SERIES_FETCHES: (read_series_fetches(spark, root), "code"),
        CUBE_FETCHES: (read_cube_fetches(spark, root), "table_code"),
    })


def observation_vintages(spark, root, location: str | None = None):
    """Writes the vintages as a new table at ``location`` (by default in the shared checkpoint folder)."""
    location = location or f"{shared_checkpoint_folder(spark)}/pricelens-{uuid.uuid4().hex}/observation_vintages"
    vt.observation_vintages(read_series_fetches(spark, root), read_catalog(spark, root)).write.parquet(location)
    return spark.read.parquet(location)


# Category cube ------------------------------------------------------------------------------

def parse_cube_payloads(spark, root):
    return cf.parse_cube_payloads(read_cube_fetches(spark, root))


def unparsable_cube_fetches(spark, root):
    return cf.unparsable_cube_fetches(read_cube_fetches(spark, root))


def parse_number(spark, root):
    return cf.cell_text_counts(read_cube_fetches(spark, root))


def hierarchy_level(spark, root):
    return cf.category_names(read_cube_fetches(spark, root)).select(
        "category_name",
        level("category_name").alias("level"),
        level_code("category_name").alias("prefix"),
    )


def recent_cube_slice(spark, root, as_of: dt.date = CUBE_AS_OF):
    return cf.recent_cube_slice(cf.parse_cube_payloads(read_cube_fetches(spark, root)), as_of)


def current_cube(spark, root):
    return _cube(spark, root)


def category_rate_history(spark, root):
    return cf.category_rate_history(read_cube_fetches(spark, root)).select(
        *rf.CATEGORY_HISTORY_COLUMNS
    )


def basket_core_measures(spark, root):
    return ci.basket_core_measures(cf.category_rate_history(read_cube_fetches(spark, root)))


def contributions_12m(spark, root):
    return ci.contributions_12m(cf.category_rate_history(read_cube_fetches(spark, root))).select(
        "panel_id", "category_name", "level", "first_period", "last_period", "n_months", "accumulated",
        "window_total",
    )


def category_rate_outliers(spark, root):
    return cc.category_rate_outliers(cf.category_rate_history(read_cube_fetches(spark, root)))


def regional_gap_drivers(spark, root):
    return cc.regional_gap_drivers(cf.category_rate_history(read_cube_fetches(spark, root)))


def pair_rate_weight(spark, root):
    return bk.pair_rate_weight(_cube(spark, root))


def latest_cube_period(spark, root):
    return bk.latest_cube_period(_cube(spark, root))


def current_basket(spark, root):
    return bk.current_basket(_cube(spark, root)).select(*bk.BASKET_COLUMNS)


def basket_total(spark, root):
    return bk.basket_total(_cube(spark, root))


def top_contributions(spark, root):
    return bk.top_contributions(_cube(spark, root))


def contribution_history(spark, root):
    return bk.contribution_history(_cube(spark, root))


def basket_reconciliation(spark, root):
    return bk.basket_reconciliation(bk.current_basket(_cube(spark, root)))


def cube_status(spark, root):
    fetches = read_cube_fetches(spark, root)
    return bk.cube_status(cf.cube_heads(fetches), cf.current_cube(fetches))


# Per-series operators -----------------------------------------------------------------------

def rolling_compound(spark, root):
    return sr.rolling_compound(observations(spark, root))


def calendar_compound(spark, root):
    return sr.calendar_compound(observations(spark, root))


def calendar_compound_running(spark, root):
    return sr.calendar_compound_running(observations(spark, root))


def moving_average(spark, root):
    return sr.moving_average(observations(spark, root))


def seasonally_adjusted_rates(spark, root):
    return seasonal.seasonally_adjusted_rates(observations(spark, root).where(F.col("family") != hd.DIFFUSION))


def monthly_change(spark, root):
    return sr.monthly_change(observations(spark, root))


def annual_close(spark, root):
    return sr.annual_close(observations(spark, root)).withColumn("year", F.col("year").cast("int"))


def last_valid(spark, root):
    return sr.last_valid(observations(spark, root))


def tail_mean(spark, root):
    return sr.tail_mean(observations(spark, root))


def last_n(spark, root, n: int = 36):
    return sr.last_n(observations(spark, root), n).select(
        "panel_id", "series_id", "position", "period", "value"
    )


def describe_series(spark, root):
    return sv.describe_series(observations(spark, root), read_catalog(spark, root))


def period_labels(spark, root):
    return sv.period_labels(observations(spark, root))


def severity_bands(spark, root):
    return sv.severity_bands(observations(spark, root))


def percent_labels(spark, root):
    return sv.percent_labels(observations(spark, root))


def series_freshness(spark, root):
    return sv.series_freshness(observations(spark, root))


# Family panels ------------------------------------------------------------------------------

def align_panel(spark, root):
    return pn.align_panel(observations(spark, root))


def panel_metrics(spark, root):
    return pn.panel_metrics(pn.align_panel(observations(spark, root)))


def cross_median(spark, root):
    return pn.cross_median(observations(spark, root))


def append_median_series(spark, root):
    return pn.append_median_series(hd.family_rows(observations(spark, root), fam.CORE))


def family_leader(spark, root):
    return pn.family_leader(observations(spark, root), read_catalog(spark, root))


def leader_history(spark, root):
    obs = observations(spark, root).where(F.col("family").isin(fam.CLASSIFICATION, fam.CORE))
    return pn.leader_history(obs, read_catalog(spark, root))


def last_periods(spark, root, n: int = 36):
    return pn.last_periods(observations(spark, root), n)


def classification_trends(spark, root):
    return fam.classification_trends(observations(spark, root), read_catalog(spark, root))


def classification_snapshot(spark, root):
    return fam.classification_snapshot(observations(spark, root), read_catalog(spark, root))


def core_trends(spark, root):
    return fam.core_trends(observations(spark, root))


def core_snapshot(spark, root):
    return fam.core_snapshot(observations(spark, root), read_catalog(spark, root))


def headline_core_gap(spark, root):
    return fam.headline_core_gap(observations(spark, root))


# Headline and diffusion reports -------------------------------------------------------------

def headline_kpis(spark, root):
    return hd.headline_kpis(observations(spark, root))


def headline_monthly(spark, root):
    return hd.headline_monthly(observations(spark, root))


def headline_12m(spark, root):
    return hd.headline_12m(observations(spark, root), read_targets(spark, root))


def headline_annual(spark, root):
    return hd.headline_annual(observations(spark, root))


def headline_recent(spark, root):
    return hd.headline_recent(observations(spark, root))


def diffusion_trend(spark, root):
    return hd.diffusion_trend(observations(spark, root))


def diffusion_summary(spark, root):
    return hd.diffusion_summary(observations(spark, root))


def target_bands(spark, root):
    return hd.target_bands(observations(spark, root), read_targets(spark, root))


def target_band_status(spark, root):
    return hd.target_band_status(observations(spark, root), read_targets(spark, root))


def annual_target_check(spark, root):
    return hd.annual_target_check(observations(spark, root), read_targets(spark, root))


def publish_reports(spark, root, store: str | None = None):
    """Brings the reports in ``store`` up to date (by default a new one in the shared checkpoint folder) and lists them."""
    return pb.publish_reports(spark, root, store or f"{shared_checkpoint_folder(spark)}/pricelens-{uuid.uuid4().hex}")


# Cross-panel views --------------------------------------------------------------------------

def panel_ranking(spark, root):
    return rg.panel_ranking(observations(spark, root))


def regional_c12_median(spark, root):
    return rg.regional_c12_median(observations(spark, root))


def regional_c12_quantiles_approx(spark, root):
    return rg.regional_c12_quantiles_approx(observations(spark, root))


# Refresh streams ----------------------------------------------------------------------------
#
# Each processes what has landed since its last call and returns the maintained table. ``store`` is the
# folder that keeps the tables and the progress between calls; without one, a call starts from nothing.

def _refreshed(spark, root, table: str, schema: str, handler_for, name: str, store: str | None):
    """Take what has landed into the tables of a refresh job, and return the job."""
    base = store or f"{shared_checkpoint_folder(spark)}/pricelens-{uuid.uuid4().hex}"
    folder = f"{base.rstrip('/')}/{name}"
    # A file source watches a folder or a pattern. Written as a pattern, the path fits the landed table
    # whether it is a single file or a folder of part files.
    stream = spark.readStream.schema(schema).parquet(f"{root.rstrip('/')}/{table}.parque[t]")
    handler = handler_for(f"{folder}/store")
    rf.start_refresh(stream, handler, f"{folder}/checkpoint", {"availableNow": True}).awaitTermination()
    return handler


def _series_refresh(spark, root, store) -> rf.SeriesRefresh:
    catalog = read_catalog(spark, root)
    return _refreshed(
        spark, root, SERIES_FETCHES, SERIES_FETCH_SCHEMA, lambda folder: rf.SeriesRefresh(catalog, folder), "series", store
    )


def refresh_observations_stream(spark, root, store=None):
    return _series_refresh(spark, root, store).current_observations(spark)


def refresh_status_stream(spark, root, store=None):
    return _series_refresh(spark, root, store).series_status(spark)


def refresh_kpis_stream(spark, root, store=None):
    return _series_refresh(spark, root, store).headline_kpis(spark)


def refresh_contributions_stream(spark, root, store=None):
    job = _refreshed(spark, root, CUBE_FETCHES, CUBE_FETCH_SCHEMA, rf.CubeRefresh, "contributions", store)
    return job.top_contributions(spark)


def refresh_category_history_stream(spark, root, store=None):
    job = _refreshed(spark, root, CUBE_FETCHES, CUBE_FETCH_SCHEMA, rf.CategoryHistoryRefresh, "category-history", store)
    return job.category_rate_history(spark)


def refresh_observation_history_stream(spark, root, store=None):
    catalog = read_catalog(spark, root)
    job = _refreshed(
        spark, root, SERIES_FETCHES, SERIES_FETCH_SCHEMA,
        lambda folder: rf.ObservationHistoryRefresh(catalog, folder), "observation-history", store,
    )
    return job.merge_observation_history(spark)
