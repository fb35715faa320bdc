"""Corpus jobs over a folder of tables: each takes ``(spark, folder)`` and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.llm import (
    chat_format, decontamination, divergence, licenses, line_dedup, merkle, mixing, quality_rules, simhash,
    substring_dedup, toxicity, url_templates,
)
from pricelens.llm.url_templates import UrlRule
from pricelens.sources.tables import read_table

TOXIC_FROM = 0.3
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
URL_RULES = [
    UrlRule("block", "net", "/"),
    UrlRule("allow", "example.net", "/en/"),
    UrlRule("block", "example.com", "/de/"),
    UrlRule("allow", "org", "/fr/"),
]


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold passages of benchmark items, with the words and items concerned."""
    found = decontamination.contaminated_words(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )
    return found.select(
        "doc_id",
        "n_words",
        F.size("hits").cast("long").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.size("hits") > 0).alias("contaminated"),
    )


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of documents by fingerprint distance."""
    groups = simhash.near_duplicate_groups(read_table(spark, folder, "documents"))
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return groups.select("doc_id", digits.alias("fingerprint"), "component_id")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the mix takes of each document, and the targets of the sources."""
    taken = mixing.copies_to_take(read_table(spark, folder, "documents"))
    return taken.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Licenses that documents name or hold, with the places of three common license names."""
    found = licenses.license_scan(read_table(spark, folder, "documents"), PHRASES)
    places = F.filter("phrase_places", lambda p: p["places"] > 0)
    base = F.transform(places, lambda p: p["label"])
    learnt = F.transform("detections", lambda d: d["label"])
    joined = lambda labels: F.array_join(F.sort_array(F.array_distinct(labels)), ",")
    return found.select(
        "doc_id",
        "n_words",
        F.aggregate(places, F.lit(0).cast("long"), lambda n, p: n + p["places"]).alias("n_base"),
        F.array_min(F.transform(places, lambda p: p["first_word"])).alias("first_word"),
        F.array_max(F.transform(places, lambda p: p["last_word"])).alias("last_word"),
        joined(base).alias("base_labels"),
        joined(F.concat(base, learnt)).alias("labels"),
        F.coalesce(
            F.array_max(F.transform("detections", lambda d: d["confidence"])),
            F.when(F.size(places) > 0, 0.5).otherwise(0.0),
        ).alias("score"),
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics of every document and whether the quality rules keep it."""
    judged = quality_rules.judged_documents(
        read_table(spark, folder, "documents"), read_table(spark, folder, "labels"), ["doc_id"]
    )
    return judged.select(
        "row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "rule",
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked, by rule or by its host's path templates."""
    return url_templates.judged_urls(read_table(spark, folder, "pages"), URL_RULES)


def toxicity_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document; a quarter of the documents is never learnt from."""
    documents, labels = (read_table(spark, folder, name) for name in ("documents", "labels"))
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    model = toxicity.train_toxicity(documents, labels.where(~held_out))
    scored = toxicity.toxicity_scores(documents, model)
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted")
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document stand in passages that the corpus holds elsewhere too."""
    kept = substring_dedup.without_repeated_passages(read_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"), "removed")


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The lines of each document that repeat an earlier line of the corpus, exactly or nearly."""
    documents = read_table(spark, folder, "documents")
    dropped = line_dedup.repeated_lines(documents)
    lines = documents.select("doc_id", F.coalesce(F.size(F.split("text", "\n")), F.lit(0)).alias("n_lines"))
    return lines.join(dropped, "doc_id", "left").select(
        "doc_id", "n_lines", F.coalesce(F.size("dropped"), F.lit(0)).alias("n_dropped"), "dropped"
    )


def chat_digests(conversations: DataFrame, tokenizer_file: str) -> DataFrame:
    """Turns and learnt text of every formatted conversation, read back from what was formatted."""
    chats = chat_format.chat_examples(conversations, tokenizer_file)
    said = F.transform(chat_format.read_turns("formatted"), lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    learnt = F.array_join(F.transform("learnt", chat_format.unescaped), "")
    read = chats.select(
        "conv_id", said.alias("said"), learnt.alias("learnt"), F.length("formatted").cast("long").alias("formatted_chars")
    )
    return read.select(
        "conv_id", F.size("said").cast("long").alias("n_turns"),
        F.sha2(F.array_join("said", ""), 256).alias("turns_sha256"),
        F.length("learnt").cast("long").alias("loss_chars"), F.sha2("learnt", 256).alias("loss_sha256"), "formatted_chars",
    )


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources of each language lie apart in their words, and the words that set each apart."""
    return divergence.source_divergence(read_table(spark, folder, "documents"))


DOCUMENT_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def manifest_audit(documents: DataFrame, received: str) -> DataFrame:
    """Documents whose received copy still leads to the manifest's root.

    ``received`` is a struct column with the fields of the document as they arrived.
    """
    leaves = documents.select(
        "doc_id", "lang", merkle.row_digest(*DOCUMENT_FIELDS).alias("leaf"),
        merkle.row_digest(*[F.col(received)[f] for f in DOCUMENT_FIELDS]).alias("received"),
    )
    siblings = F.array_join(F.transform("proof", lambda s: F.concat(s["before"], s["after"])), "")
    folded = merkle.merkle_manifest(leaves, "lang", ["doc_id"]).select(
        "doc_id", "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"),
        merkle.folded_root("received").alias("folded_root"),
    )
    return folded.withColumn("verified", F.col("folded_root") == F.col("root"))
