"""Batch landing job: writes the cleaned and derived tables of one folder of landed feeds.

    python -m pricelens.plans.landing <landed folder> <output folder>

Tables written (Parquet, overwritten whole on each run, which replaces each source's rows):

- ``series_fetches_deduped``: one row per fetch id;
- ``series_rows`` and ``series_quarantine``: typed rows of usable fetches, and the fetches that
  give no rows with their reason;
- ``observations`` and ``series_status``: each source's newest fetch, and why it is (un)usable;
- ``observation_history``: each month's value from the newest fetch that reported it;
- ``cube_rows`` and ``cube_quarantine``: the long cube table, and fetches whose body gives none;
- ``contributions``: the ranking of each panel's latest basket;
- ``category_history``: rate and weight per panel, category and month, newest published value.

Observations and rankings are written partitioned by a hash bucket of the panel, so readers of a
few panels prune files.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.operators.basket import top_contributions
from pricelens.sources import cube_feed as cf
from pricelens.sources import series_feed as sf
from pricelens.sources.fetches import single_fetches
from pricelens.sources.tables import read_catalog, read_cube_fetches, read_series_fetches
from pricelens.streaming.refresh import CATEGORY_HISTORY_COLUMNS

DEFAULT_BUCKETS = 64


def write_table(df: DataFrame, path: str, bucketed: bool = False, buckets: int = DEFAULT_BUCKETS) -> None:
    """Overwrite a Parquet table; with ``bucketed``, partition it by a hash bucket of the panel."""
    if bucketed:
        df = df.withColumn("bucket", F.pmod(F.xxhash64("panel_id"), F.lit(buckets)).cast("int"))
        df.repartition("bucket").write.mode("overwrite").partitionBy("bucket").parquet(path)
    else:
        df.write.mode("overwrite").parquet(path)


def run_landing(spark: SparkSession, root: str, out: str) -> None:
    out = out.rstrip("/")
    fetches = read_series_fetches(spark, root)
    catalog = read_catalog(spark, root)
    cube_fetches = read_cube_fetches(spark, root)

    write_table(single_fetches(fetches), f"{out}/series_fetches_deduped")
    write_table(sf.parse_series_payloads(fetches), f"{out}/series_rows")
    write_table(sf.quarantined_series_fetches(fetches), f"{out}/series_quarantine")
    write_table(sf.current_observations(fetches, catalog), f"{out}/observations", bucketed=True)
    write_table(sf.series_status(fetches, catalog), f"{out}/series_status")
    write_table(sf.merge_observation_history(fetches, catalog), f"{out}/observation_history")
    write_table(cf.parse_cube_payloads(cube_fetches), f"{out}/cube_rows")
    write_table(cf.unparsable_cube_fetches(cube_fetches), f"{out}/cube_quarantine")
    write_table(
        top_contributions(cf.current_cube(cube_fetches)), f"{out}/contributions", bucketed=True
    )
    write_table(
        cf.category_rate_history(cube_fetches).select(*CATEGORY_HISTORY_COLUMNS),
        f"{out}/category_history",
    )


def main(argv: list[str]) -> None:
    if len(argv) != 2:
        raise SystemExit("usage: python -m pricelens.plans.landing <landed folder> <output folder>")
    spark = SparkSession.builder.appName("pricelens-landing").getOrCreate()
    run_landing(spark, argv[0], argv[1])


if __name__ == "__main__":
    main(sys.argv[1:])
