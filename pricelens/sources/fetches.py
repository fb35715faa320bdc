"""Landed fetch tables: de-duplication and choice of the newest fetch per source.

A landed table may hold the same fetch twice (identical rows) and fetches may land out of order.
Copies are looked for on the id column alone, and only fetches that seem to have some are shuffled with
their bodies, keyed by the whole row, so the shuffle is even however skewed the sources are. The newest
fetch of a source is found on narrow key columns with ``max_by``, which combines partially on the map
side, so a hot source never lands whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def parse_json_array(body: str, schema: str) -> Column:
    """The column ``body`` as a struct whose ``items`` are the elements of the JSON array it holds.

    ``items`` is null unless the whole text is one array. Read on its own, a lone object would count as an
    array of one, and anything after the array would be ignored; as a field of an object neither can happen.
    """
    wrapped = F.concat(F.lit('{"items":'), F.col(body), F.lit("}"))
    return F.from_json(wrapped, f"struct<items:{schema}>", {"allowSingleQuotes": "false"})


#: Bits of the table that marks repeated ids: 16 MB at most, whatever the number of fetches.
MARK_BITS = 1 << 27


def single_fetches(fetches: DataFrame) -> DataFrame:
    """One row per fetch, like :func:`dedupe_fetches`, for rows that hold bodies.

    Only bodies of fetches that landed more than once are shuffled. The ids of those are hashed into a bit
    table, which every task that scans bodies gets. An id that falls on a bit set by another one has its
    body shuffled too, and stays: the table decides how a row goes, not whether it is kept.
    """
    place = F.pmod(F.xxhash64("fetch_id"), F.lit(MARK_BITS))
    repeated = fetches.groupBy("fetch_id").agg(F.count("*").alias("landed")).where("landed > 1")
    # Positions in a bitmap count from 0, in blocks that are numbered from 1.
    marks = repeated.select(place.alias("place")).groupBy(F.bitmap_bucket_number(F.col("place") + 1).alias("_block")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(F.col("place") + 1)).alias("_marks")
    )
    at = F.bitmap_bit_position(place + 1)
    byte = F.conv(F.hex(F.substring("_marks", (at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    marked = fetches.withColumn("_block", F.bitmap_bucket_number(place + 1)).join(F.broadcast(marks), "_block", "left")
    seems_repeated = F.coalesce(F.getbit(byte, (at % 8).cast("int")) == 1, F.lit(False))
    once = marked.where(~seems_repeated).select(*fetches.columns)
    return once.union(marked.where(seems_repeated).select(*fetches.columns).dropDuplicates())


def dedupe_fetches(fetches: DataFrame) -> DataFrame:
    """One row per ``fetch_id``; copies of a fetch are equal in every column, so any one is kept.

    Whole rows are the grouping key: the aggregation is hash-based (no sort of bodies) and
    combines on the map side, so a fetch landed a great many times collapses before the shuffle
    instead of filling one task.
    """
    return fetches.dropDuplicates()


def recency_key(fetched_at: str = "fetched_at", fetch_id: str = "fetch_id") -> Column:
    """Ordering of fetches of one source: the later ``fetched_at`` wins, then the greater id."""
    return F.struct(F.col(fetched_at), F.col(fetch_id))


def newest_fetch_ids(fetches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``fetch_id`` of the newest fetch of each key, by ``fetched_at`` then ``fetch_id``."""
    return fetches.groupBy(*keys).agg(F.max_by("fetch_id", recency_key()).alias("fetch_id"))


def newest_fetches(fetches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The newest fetch of each key, by ``fetched_at`` then ``fetch_id``; all columns kept.

    The choice is made on key columns only; bodies then meet the chosen ids in a semi-join by
    fetch id (broadcast when the chosen ids are few) and copies of a fetch collapse to one row.
    """
    chosen = newest_fetch_ids(fetches, keys).select("fetch_id")
    return dedupe_fetches(fetches.join(chosen, "fetch_id", "left_semi"))
