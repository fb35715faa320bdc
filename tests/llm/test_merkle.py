"""The manifest's root and proofs against a tree built node by node."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from pricelens.llm import merkle, queries


def _digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _top(nodes):
    while len(nodes) > 1:
        nodes = [_digest(*nodes[i : i + merkle.FANOUT]) for i in range(0, len(nodes), merkle.FANOUT)]
    return nodes[0]


@pytest.mark.parametrize("levels", [1, 2, 3])
def test_root_and_proofs(spark, monkeypatch, levels):
    monkeypatch.setattr(merkle, "BLOCK_LEVELS", levels)
    sizes = {None: 73, "": 1, "de": 8, "en": 600, "fr": 65}
    rows = [(i, tree, _digest(str(tree), str(i)), 7) for tree, n in sizes.items() for i in range(n)]
    leaves = spark.createDataFrame(rows, "id long, lang string, leaf string, root long").repartition(6)
    found = merkle.merkle_manifest(leaves, "lang", ["id"]).withColumn("folded", merkle.folded_root("leaf"))
    subroots = {tree: _top([leaf for _, of, leaf, _ in rows if of == tree]) for tree in sizes}
    root = _top(list(subroots.values()))
    found = found.collect()
    assert len(found) == len(rows)
    assert {(r["id"], r["lang"], r["leaf"], 7) for r in found} == set(rows)
    assert {(r["root"], r["folded"]) for r in found} == {(root, root)}
    assert {r["lang"]: r["subroot"] for r in found} == subroots


def test_repeated_rows_and_null_ids(spark):
    rows = [(None, "b")] * 20 + [(1, "c")] * 9 + [(1, "a"), (None, None)]
    leaves = spark.createDataFrame(rows, "id long, text string").select("*", merkle.row_digest("id", "text").alias("leaf"))
    found = merkle.merkle_manifest(leaves.withColumn("tree", F.lit(None).cast("string")), "tree", ["id"]).collect()
    framed = lambda v: "-" if v is None else f"{len(str(v))}:{v}"
    expected = sorted((i is not None, i or 0, _digest(framed(i), framed(t))) for i, t in rows)
    assert len(found) == len(rows)
    assert {r["root"] for r in found} == {_top([leaf for *_, leaf in expected])}


def test_altered_copies_do_not_lead_to_the_root(spark):
    schema = "doc_id long, source string, lang string, n_chars long, text string, root string"
    rows = [(i, None, "en" if i % 2 else None, 3, None if i == 4 else f"É{i}", "x") for i in range(30)]
    documents = spark.createDataFrame(rows, schema)
    altered = F.when(F.col("doc_id") % 5 == 0, F.lower("text")).otherwise(F.col("text"))
    received = F.struct("doc_id", "source", "lang", "n_chars", altered.alias("text"))
    found = queries.manifest_audit(documents.withColumn("received", received), "received").collect()
    assert {r["doc_id"] for r in found if not r["verified"]} == set(range(0, 30, 5))
    assert len(found) == 30 and queries.manifest_audit(documents.limit(0).withColumn("received", received), "received").count() == 0
