"""The corpus pipeline: from raw documents to a training mix, in five stages.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is what the stage before it kept, and its result is
written as Parquet before the next one reads it. ``run`` applies all stages to the ``documents`` table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.llm import decontamination, line_dedup, mixing, quality_rules, simhash
from pricelens.llm.stored import stored
from pricelens.sources.tables import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that the base check or a learnt quality rule rejects."""
    return quality_rules.kept_documents(docs, read_table(spark, sf_dir, "labels"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take out lines that stand earlier in the corpus; every document stays, with the rest of its text."""
    return line_dedup.without_repeated_lines(docs).select(_with_length(docs))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group of near-duplicates: that with the smallest id.

    Rows without an id are documents of their own and come after those with one. Of rows that share an id,
    one stays if they are alike, and all if they are not.
    """
    rows = _numbered(docs)
    doc_id = F.col("document.doc_id")
    place = F.struct(doc_id.isNull().alias("unnamed"), doc_id.alias("id"), "row")
    groups = simhash.near_duplicate_groups(rows.select(place.alias("doc_id"), "document.text"))
    first = groups.where("doc_id = component_id").select("doc_id.row")
    return rows.join(first, "row", "left_semi").select("document.*")


def drop_benchmark_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that hold a passage of a benchmark item, whether or not they have an id."""
    rows = _numbered(docs)
    texts = rows.select(F.col("row").alias("doc_id"), "document.text")
    found = decontamination.contaminated_words(texts, read_table(spark, sf_dir, "benchmark"))
    held = found.where(F.size("hits") > 0).select(F.col("doc_id").alias("row"))
    return rows.join(held, "row", "left_anti").select("document.*")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each source's documents as often as its target weight asks for."""
    return mixing.mixed_documents(docs)


STAGES = [
    ("quality rules", keep_good_documents),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_benchmark_documents),
    ("source mix", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The training mix of the ``documents`` table in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs


def _numbered(docs: DataFrame) -> DataFrame:
    """Every row of ``docs`` as ``document``, with a stored number ``row`` of its own."""
    return stored(docs.select(F.struct("*").alias("document"), F.monotonically_increasing_id().alias("row")))


def _with_length(docs: DataFrame) -> list:
    """All columns of ``docs``, with ``n_chars`` set to the length of the text as it is now."""
    length = F.length("text").cast(docs.schema["n_chars"].dataType) if "n_chars" in docs.columns else None
    return [length.alias(c) if c == "n_chars" else F.col(c) for c in docs.columns]
