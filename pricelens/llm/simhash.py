"""SimHash near-duplicates by covering locality-sensitive hashing.

A document's fingerprint has 64 bits, each the majority vote of its word shingles' hashes. Two
fingerprints are linked if they differ in at most ``max_bits`` bits. The candidates come from
``2 ** (max_bits + 1) - 1`` tables keyed by masked fingerprints. Each bit position is given a nonzero
vector of ``max_bits + 1`` bits, and a table's mask holds the positions whose vector has an odd
product with the table's number. The vectors of ``max_bits`` differing positions cannot span the whole
space, so some table masks all of them out: every pair within the radius meets, with no chance of a miss.

Copies are folded into one fingerprint first. A bucket emits links that connect its members, never
all pairs. A bucket with too many members to compare is split by a second covering of the bits that
its mask left free, which keeps the guarantee, so no bucket is cut off.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelens.llm.components import connected_components
from pricelens.llm.stored import stored
from pricelens.llm.wordspans import text_slices

SHINGLE_WORDS = 4
MAX_BITS = 4
HASH_SEED = 42
BUCKET_MEMBERS = 4096
#: With this step through the vectors, masks over few positions still hold a fair share of them.
SPREAD = 4
#: A bucket with so few free bits is always compared whole: it has at most 4,096 different members.
SMALL_FREE_BITS = 12
_ALL_BITS = (1 << 64) - 1


def simhash_fingerprints(documents: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (64 bits in a long) for every row of ``documents``.

    Words are separated by ASCII white space, with A-Z lower-cased. A bit is set if it is set in over
    half of the shingles' XXH64 values, repeats included. A text of fewer words is one shingle; a null
    text or one without words has fingerprint zero.
    """
    doc_id = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(
        _fingerprinter(shingle_words), f"doc_id {doc_id}, fingerprint bigint"
    )


def near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_bits: int = MAX_BITS,
    bucket_members: int = BUCKET_MEMBERS,
) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id`` for every row of ``documents``.

    ``component_id`` is the smallest ``doc_id`` that is reachable over links of at most ``max_bits``
    differing bits, the row's own included. Texts without words share fingerprint zero and are linked
    like any other. Rows that repeat a ``doc_id`` are all kept; a null ``doc_id`` is never a
    ``component_id`` unless its component has no other. Other columns are ignored.
    """
    prints = stored(simhash_fingerprints(documents, shingle_words))
    distinct = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first")))
    links = near_fingerprints(distinct.select("fingerprint"), max_bits, bucket_members)
    roots = distinct.join(
        connected_components(links).withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    ).withColumn("root", F.coalesce("root", "fingerprint"))
    firsts = roots.groupBy("root").agg(F.min("first").alias("component_id"))
    named = roots.select("fingerprint", "root").join(firsts, "root").drop("root")
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def near_fingerprints(
    fingerprints: DataFrame, max_bits: int = MAX_BITS, bucket_members: int = BUCKET_MEMBERS
) -> DataFrame:
    """Links ``a``, ``b`` that connect all fingerprints within ``max_bits`` of each other.

    ``fingerprints`` has one column of distinct longs. A link joins two members of one chain of near
    fingerprints, so the components are those of the full graph though most of its edges are left out.
    """
    spark = fingerprints.sparkSession
    rows = fingerprints.select(F.col(fingerprints.columns[0]).alias("f"), F.lit(0).cast("long").alias("cover"))
    links, covers = None, [0]
    while covers:
        # A cover is the mask that the members of a bucket agree on; each turn covers the bits it leaves free.
        masks = [
            (cover, _signed(cover & _ALL_BITS | mask))
            for cover in covers
            for mask in covering_masks(~cover & _ALL_BITS, max_bits)
        ]
        keyed = rows.join(F.broadcast(spark.createDataFrame(masks, "cover long, mask long")), "cover").select(
            "f", F.xxhash64("mask", F.col("f").bitwiseAND(F.col("mask"))).alias("key"), F.col("mask").alias("cover")
        )
        compared = stored(
            keyed.distinct().repartition("key", "cover").sortWithinPartitions("key", "cover", "f").mapInArrow(
                _comparer(max_bits, bucket_members), "a bigint, b bigint, cover bigint"
            )
        )
        found = compared.where("b is not null").select("a", "b").distinct()
        links = found if links is None else links.union(found)
        rows = compared.where("b is null").select(F.col("a").alias("f"), "cover").distinct()
        covers = [row[0] for row in rows.select("cover").distinct().collect()]
    return links


def covering_masks(positions: int, max_bits: int) -> list[int]:
    """Masks over the set bits of ``positions``: any ``max_bits`` of these are absent from one mask."""
    vectors = (1 << (max_bits + 1)) - 1
    bits = [i for i in range(64) if positions >> i & 1]
    return [
        sum(1 << bit for n, bit in enumerate(bits) if (n * SPREAD % vectors + 1 & table).bit_count() & 1)
        for table in range(1, vectors + 1)
    ]


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def _fingerprinter(shingle_words: int) -> Callable:
    def fingerprint(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            values = [_fingerprint(text.as_py(), shingle_words) for text in batch.column("text").cast(pa.binary())]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.array(values, dtype=np.uint64).view(np.int64))],
                names=["doc_id", "fingerprint"],
            )

    return fingerprint


def _fingerprint(text: bytes | None, shingle_words: int) -> int:
    joined = b" ".join((text or b"").lower().split())
    if not joined:
        return 0
    gaps = np.flatnonzero(np.frombuffer(joined, dtype=np.uint8) == 0x20)
    starts = [0, *(gaps + 1).tolist()]
    ends = [*gaps.tolist(), len(joined)][shingle_words - 1 :] or [len(joined)]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[s:e], HASH_SEED) for s, e in zip(starts, ends)], dtype="<u8")
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    majority = 2 * bits.sum(axis=0, dtype=np.int64) > len(hashes)
    return int(np.packbits(majority, bitorder="little").view("<u8")[0])


def _comparer(max_bits: int, bucket_members: int) -> Callable:
    """Links within each bucket; members of an oversized bucket are handed on with its cover."""

    def emit(a: np.ndarray, b: np.ndarray | None, cover: np.ndarray | None) -> pa.RecordBatch:
        empty = pa.nulls(len(a), pa.int64())
        return pa.RecordBatch.from_arrays(
            [pa.array(a), empty if b is None else pa.array(b), empty if cover is None else pa.array(cover)],
            names=["a", "b", "cover"],
        )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = np.zeros((3, 0), dtype=np.int64)
        passing = None  # the oversized bucket whose members are handed on as they come
        for batch in batches:
            new = np.stack([batch.column(c).to_numpy() for c in ("f", "key", "cover")])
            rows = np.concatenate((rest, new), axis=1)
            if passing is not None:
                same = (rows[1:] == passing[:, None]).all(axis=0)
                yield emit(rows[0, same], None, rows[2, same])
                rows = rows[:, ~same]
                if not rows.shape[1]:
                    rest = rows
                    continue
                passing = None
            last = (rows[1:] == rows[1:, -1:]).all(axis=0)
            complete, rest = rows[:, ~last], rows[:, last]
            yield from _bucket_links(complete, max_bits, bucket_members, emit)
            if rest.shape[1] > bucket_members and _free_bits(rest[2, :1])[0] > SMALL_FREE_BITS:
                passing = rest[1:, 0].copy()
                yield emit(rest[0], None, rest[2])
                rest = rest[:, :0]
        yield from _bucket_links(rest, max_bits, bucket_members, emit)

    return compare


def _bucket_links(rows: np.ndarray, max_bits: int, bucket_members: int, emit: Callable) -> Iterator[pa.RecordBatch]:
    """Links for whole buckets, sorted by bucket: a star for each chain of near members."""
    if not rows.shape[1]:
        return
    f = rows[0]
    change = np.flatnonzero((rows[1:, 1:] != rows[1:, :-1]).any(axis=0)) + 1
    edges = np.concatenate(([0], change, [len(f)]))
    sizes = np.repeat(np.diff(edges), np.diff(edges))
    large = (sizes > bucket_members) & (_free_bits(rows[2]) > SMALL_FREE_BITS)
    if large.any():
        yield emit(f[large], None, rows[2, large])
    bucket_end = np.repeat(edges[1:], np.diff(edges))
    root = np.arange(len(f))
    at, step = np.flatnonzero(~large & (sizes > 1)), 1
    while len(at := at[at + step < bucket_end[at]]):
        near = at[np.bitwise_count((f[at] ^ f[at + step]).view(np.uint64)) <= max_bits]
        _join_roots(root, near, near + step)
        step += 1
    moved = np.flatnonzero(root != np.arange(len(f)))
    if len(moved):
        yield emit(f[moved], f[root[moved]], None)


def _free_bits(covers: np.ndarray) -> np.ndarray:
    return 64 - np.bitwise_count(covers.view(np.uint64)).astype(np.int64)


def _join_roots(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Merge the trees of each pair (a, b) in place; every node then points at its root."""
    while len(a):
        low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
        apart = low != high
        if not apart.any():
            return
        a, b = a[apart], b[apart]
        np.minimum.at(root, high[apart], low[apart])
        while (root[root] != root).any():
            root[:] = root[root]
