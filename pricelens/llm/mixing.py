"""Mixing the sources of a corpus to target weights by systematic sampling.

Within a source, every document expects the same number of copies: the source's target over its size.
The expected copies are summed in order of size, one offset that is fixed for the source is added, and
a document is taken once for each whole number that its part of the sum crosses. The sum of copies is
thus exact, and because the documents are ordered by size, the words taken differ from the target by
the longest document of the source at most.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricelens.llm.stored import stored

WEIGHTS = (1, 2, 3)
MAX_COPIES = 3
SEED = 17
_WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column | str) -> Column:
    """Number of words separated by ASCII white space; zero for null."""
    return F.coalesce(F.regexp_count(text, F.lit(_WORD)), F.lit(0)).cast("long")


def source_targets(
    sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_copies: int = MAX_COPIES
) -> DataFrame:
    """``source``, ``source_size`` and ``target`` (words) for every source of ``sizes``.

    Sources in code point order, null last, take the ``weights`` in turn. They share the words of the
    whole corpus by weight, but no more than ``max_copies`` times their own; what that leaves over is
    shared out again among the others. This is a water level: sources whose limit lies below
    ``level * weight`` are at their limit, all others at ``level * weight``.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(
        F.array(*[F.lit(float(w)) for w in weights]), (F.row_number().over(in_order) - 1) % len(weights) + 1
    )
    limit = F.col("source_size") * F.lit(float(max_copies))
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    levels = totals.withColumn("weight", weight).withColumn("limit", limit).withColumn(
        "level",
        (F.sum("source_size").over(Window.partitionBy()) - F.coalesce(
            F.sum("limit").over(by_limit.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)
        )) / F.sum("weight").over(by_limit.rowsBetween(0, Window.unboundedFollowing)),
    )
    level = F.min(F.when(F.col("level") * F.col("weight") <= F.col("limit"), F.struct(
        F.col("limit") / F.col("weight"), F.col("level").alias("level")
    ))).over(Window.partitionBy())["level"]
    return levels.withColumn("level", level).select(
        "source", "source_size", F.least(F.col("level") * F.col("weight"), "limit").alias("target")
    )


def copies_to_take(
    documents: DataFrame,
    weights: tuple[float, ...] = WEIGHTS,
    max_copies: int = MAX_COPIES,
    seed: int = SEED,
) -> DataFrame:
    """``doc_id``, ``source``, ``size``, ``source_size``, ``target`` and ``copies`` for every document.

    ``documents`` needs ``doc_id``, ``source`` and ``text``; other columns are ignored. Every row has a
    result, repeated ones too, and the same input gives the same mix. Texts without words have size
    zero; a source of such texts has target zero and gives no copies. A null source is a source.
    """
    sizes = stored(documents.select("doc_id", "source", word_count("text").alias("size")))
    targets = stored(source_targets(sizes, weights, max_copies))
    # Range slices split a source over many tasks; each row's place is its place in the slice plus
    # the rows that earlier slices hold of its source.
    order = [F.col("source").asc_nulls_last(), F.col("size").desc(), F.col("doc_id").asc()]
    numbered = stored(
        sizes.repartitionByRange(*order).sortWithinPartitions(*order)
        .withColumn("slice", F.spark_partition_id())
        .withColumn("number", F.monotonically_increasing_id())
    )
    slices = numbered.groupBy("source", "slice").agg(F.count("*").alias("rows"), F.min("number").alias("first"))
    earlier = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = slices.withColumn("rows_before", F.coalesce(F.sum("rows").over(earlier), F.lit(0)))
    start = slices.alias("s").join(targets.alias("t"), F.col("s.source").eqNullSafe(F.col("t.source"))).select(
        F.col("s.source").alias("of"), F.col("slice").alias("in_slice"), "first", "rows_before", "source_size", "target"
    )
    place = F.col("number") - F.col("first") + F.col("rows_before")
    expected = F.when(F.col("source_size") > 0, F.least(F.col("target") / F.col("source_size"), F.lit(float(max_copies)))).otherwise(0.0)
    offset = (F.pmod(F.xxhash64(F.lit(seed), "source"), F.lit(1 << 20)) + 0.5) / (1 << 20)
    crossed = F.floor((place + 1) * F.col("expected") + offset) - F.floor(place * F.col("expected") + offset)
    return (
        numbered.join(start, (F.col("slice") == F.col("in_slice")) & F.col("source").eqNullSafe(F.col("of")))
        .withColumn("expected", expected)
        .select("doc_id", "source", "size", "source_size", "target", crossed.cast("int").alias("copies"))
    )


def mixed_documents(documents: DataFrame, **mix) -> DataFrame:
    """The documents of the mix, each row as often as it is taken, numbered by ``copy`` from 1.

    A column ``copy`` of the input is replaced. Every row is sampled for itself, whether or not it has an id of
    its own. The parameters are those of ``copies_to_take``.
    """
    rows = stored(documents.select(F.struct("*").alias("row"), F.monotonically_increasing_id().alias("number")))
    # The text's hash comes before the number, so that the choice among rows without an id doesn't depend on
    # how the table is split.
    own_id = F.struct("row.doc_id", F.xxhash64("row.text").alias("text"), "number")
    taken = copies_to_take(rows.select(own_id.alias("doc_id"), "row.source", "row.text"), **mix).where("copies > 0")
    copies = rows.join(taken.select("doc_id.number", "copies"), "number").select(
        "row", F.explode(F.sequence(F.lit(1), "copies")).alias("copy")
    )
    return copies.select(*[F.col("row")[c].alias(c) for c in documents.columns if c != "copy"], "copy")
