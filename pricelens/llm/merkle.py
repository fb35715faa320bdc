"""Merkle manifest: one digest for a whole table, and for each row the proof that ties it to that digest.

The rows of each tree (a language, say) are cut into aligned blocks. A block grows its own subtree. Then the
blocks exchange the roots of their subtrees as in a butterfly network: in each round, up to ``FANOUT`` blocks
that stand at the same place below neighbouring nodes swap these nodes' digests, and each of them computes
the parent for itself. After the last round every block knows the tree's root and the upper part of its proof,
so nothing is passed back down. The roots of the trees are the leaves of one more tree of the same kind.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelens.llm.stored import stored
from pricelens.operators.ranking import rank_within

FANOUT = 8
#: Levels of the tree that a block holds; it has ``FANOUT`` to this power rows at most.
BLOCK_LEVELS = 3


def row_digest(*values: Column | str) -> Column:
    """SHA-256 of several values, each written with its length in bytes, so that none runs into the next."""
    texts = [(F.col(v) if isinstance(v, str) else v).cast("string") for v in values]
    framed = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*framed), 256)


def merkle_manifest(rows: DataFrame, tree: str, order: Sequence[str], leaf: str = "leaf") -> DataFrame:
    """All columns of ``rows`` with ``subroot``, ``root`` and ``proof``.

    ``leaf`` is a column with each row's digest; ``tree`` says which tree a row belongs to, where null is a tree
    too. Leaves stand in the order of the columns ``order`` (null first), then of their digests, so the order of
    equal rows doesn't matter. While a level has several nodes, every ``FANOUT`` consecutive ones, or what is
    left of them, have a parent: the digest of their digests. ``subroot`` is the digest at the top of a row's
    tree; the subroots, ordered by ``tree``, are joined in the same way to ``root``.

    Columns of ``rows`` with these three names are replaced. ``proof`` lists, from the leaf upwards, the digests
    ``before`` and ``after`` each node in its run of siblings; :func:`folded_root` goes along it. An empty table
    has an empty manifest. Pass narrow rows: all columns are carried along.
    """
    leaves = rows.select(
        F.struct(tree).alias("tree"), F.struct("*").alias("row"), F.col(leaf).alias("leaf"), F.struct(*order).alias("at")
    )
    blocks, tops = _grown(leaves)
    subroots = tops.where("block = 0").select(
        F.struct(F.lit(True)).alias("tree"), F.col("tree").alias("row"), F.col("top").alias("leaf"),
        F.col("tree").alias("at"),
    )
    roots = _with_proofs(*_grown(subroots)).select(
        F.col("row").alias("tree"), F.col("top").alias("root"), F.col("proof").alias("root_proof")
    )
    proven = _with_proofs(blocks, tops).join(roots, "tree")
    return proven.select(
        *[F.col("row")[c].alias(c) for c in rows.columns if c not in ("subroot", "root", "proof")],
        F.col("top").alias("subroot"), "root", F.concat("proof", "root_proof").alias("proof"),
    )


def folded_root(leaf: Column | str, proof: Column | str = "proof") -> Column:
    """The root that a leaf's digest leads to along its proof."""
    start = F.col(leaf) if isinstance(leaf, str) else leaf
    return F.aggregate(proof, start, lambda node, s: F.sha2(F.concat(s["before"], node, s["after"]), 256))


def _digest(nodes: Column) -> Column:
    return F.sha2(F.array_join(nodes, ""), 256)


def _siblings(before: Column, after: Column) -> Column:
    return F.struct(F.array_join(before, "").alias("before"), F.array_join(after, "").alias("after"))


def _grown(leaves: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The blocks of every tree with their inner nodes, and what the blocks learn from each other."""
    size = FANOUT**BLOCK_LEVELS
    # The last column tells copies apart, so that a range slice never has to hold a row's copies whole.
    apart = leaves.withColumn("copy", F.monotonically_increasing_id())
    placed = rank_within(apart, "tree", [F.col(c).asc() for c in ("at", "leaf", "copy")], rank="place", group_size="n")
    blocks = placed.groupBy("tree", "n", F.floor((F.col("place") - 1) / size).alias("block")).agg(
        F.sort_array(F.collect_list(F.struct("place", "leaf", "row"))).alias("leaves")
    ).withColumn("level0", F.transform("leaves", lambda x: x["leaf"]))
    top = F.col("level0")
    for level in range(BLOCK_LEVELS):
        nodes = F.col(f"level{level}")
        parents = F.transform(
            F.sequence(F.lit(0), F.floor((F.size(nodes) - 1) / FANOUT).cast("int")),
            lambda i: _digest(F.slice(nodes, i * FANOUT + 1, FANOUT)),
        )
        blocks = blocks.withColumn(f"level{level + 1}", F.when(F.col("n") > FANOUT**level, parents))
        top = F.coalesce(f"level{level + 1}", top)
    blocks = stored(blocks.withColumn("top", top[0]))
    return blocks, _exchanged(blocks.select("tree", "block", F.ceil(F.col("n") / size).alias("blocks"), "top"))


def _exchanged(tops: DataFrame) -> DataFrame:
    """Each block with the root of its tree as ``top`` and the part of its proof above the block."""
    most = tops.agg(F.max("blocks")).first()[0] or 0
    tops = tops.withColumn("upper", F.array().cast("array<struct<before:string,after:string>>"))
    below = 1
    while below < most:
        tops = stored(_round(tops, below))
        below *= FANOUT
    return tops


def _round(tops: DataFrame, below: int) -> DataFrame:
    """One round of the exchange, between nodes that have ``below`` blocks each.

    A block meets those that stand at its own place below the other nodes of the run. Only the last node can have
    fewer blocks; these stand in for the ones that it lacks. A tree of one node is done and stays as it is.
    """
    place = F.col("block") % below
    node = F.floor(F.col("block") / below)
    holders = F.least(F.lit(below), F.col("blocks") - node * below)
    sent = tops.select(
        "tree", node.alias("node"), F.struct("block", "blocks", "top", "upper").alias("from"),
        place.alias("own"), F.explode(F.sequence(place, F.lit(below - 1).cast("long"), holders)).alias("place"),
    )
    met = sent.groupBy("tree", F.floor(F.col("node") / FANOUT).alias("run"), "place").agg(
        F.sort_array(F.collect_list(
            F.struct("node", F.col("from.top").alias("top"), (F.col("own") == F.col("place")).alias("own"), "from")
        )).alias("run_nodes")
    )
    nodes = F.col("run_nodes")

    def parent(x: Column) -> Column:
        digests = lambda side: F.transform(F.filter(nodes, side), lambda y: y["top"])
        siblings = _siblings(digests(lambda y: y["node"] < x["node"]), digests(lambda y: y["node"] > x["node"]))
        going_on = x["from"]["blocks"] > below
        return F.struct(
            x["from"]["block"].alias("block"), x["from"]["blocks"].alias("blocks"),
            F.when(going_on, _digest(F.transform(nodes, lambda y: y["top"]))).otherwise(x["top"]).alias("top"),
            F.when(going_on, F.concat(x["from"]["upper"], F.array(siblings))).otherwise(x["from"]["upper"]).alias("upper"),
        )

    return met.select("tree", F.inline(F.transform(F.filter(nodes, lambda x: x["own"]), parent)))


def _with_proofs(blocks: DataFrame, tops: DataFrame) -> DataFrame:
    """``tree``, ``row``, ``top`` and the whole ``proof`` within its tree for every leaf."""

    def proven(x: Column, i: Column) -> Column:
        steps = []
        for level in range(BLOCK_LEVELS):
            nodes, at = F.col(f"level{level}"), F.floor(i / FANOUT**level).cast("int")
            first = at - at % FANOUT
            siblings = _siblings(F.slice(nodes, first + 1, at - first), F.slice(nodes, at + 2, first + FANOUT - 1 - at))
            steps.append(F.when(F.col("n") > FANOUT**level, siblings))
        return F.struct(x["row"].alias("row"), F.array_compact(F.array(*steps)).alias("lower"))

    known = blocks.drop("top").join(tops.drop("blocks"), ["tree", "block"])
    return known.select("tree", "top", "upper", F.inline(F.transform("leaves", proven))).select(
        "tree", "row", "top", F.concat("lower", "upper").alias("proof")
    )
