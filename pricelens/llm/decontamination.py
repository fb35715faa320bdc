"""Benchmark decontamination by a prefix-filtered containment join.

Every benchmark item is cut into windows of consecutive words; a document is contaminated where a
window occurs in it. The search is a set join on short word shingles. A window can only occur where
all its shingles occur, so one of them is a sufficient join key: the shingle that is rarest in the
whole corpus, which keeps common phrases out of the join. A document's side of the join carries the
few words around a key, so length and position bounds and the exact comparison need no second look
at the documents.

Documents are read twice: for the shingle counts, and for the places of the chosen keys. A bit table
of fixed size (512 KB) tells which shingles of a document matter; it only saves rows, never decides.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelens.llm.stored import stored
from pricelens.llm.wordspans import (
    ALPHANUMERIC, find_words, shingle_hashes, starts_of_full_runs, text_slices, word_hashes,
)

WINDOW_WORDS = 10
SHINGLE_WORDS = 3
BIT_TABLE_BITS = 22

_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_PLACES = "array<struct<shingle: bigint, at: int, before: int, around: string>>"


def contaminated_words(
    documents: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Where windows of benchmark items occur in each document.

    ``documents`` needs ``doc_id`` and ``text``, ``benchmark`` ``item_id`` and ``text``; other
    columns are ignored. Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z
    lower-cased. An item of fewer than ``window_words`` words is one window; one without words (or
    with a null text) has none. Returns a row for every row of ``documents``, equal ones included:
    ``doc_id``, ``n_words``, ``hits`` (distinct word positions inside an occurrence) and ``items``
    (distinct ids of occurring items as strings in order; a null id is the empty string). A null or
    empty text has no words.
    """
    windows = stored(_windows(benchmark, window_words))
    tokens = windows.select("window").distinct().mapInArrow(
        _window_shingles, "window string, words int, offset int, shingle bigint"
    )
    tokens = stored(tokens)
    lengths = [row[0] for row in tokens.select(F.least("words", F.lit(SHINGLE_WORDS))).distinct().collect()]
    texts = documents.select("doc_id", "text")

    counts = texts.select("text").mapInArrow(
        _counter(_bit_table(tokens), lengths), "shingle bigint, n bigint"
    )
    counts = counts.groupBy("shingle").agg(F.sum("n").alias("n"))
    rarest = (
        tokens.join(counts, "shingle")
        .groupBy("window", "words")
        .agg(F.min(F.struct("n", "offset", "shingle")).alias("key"))
        .select("window", "words", "key.offset", "key.shingle")
    )
    keys = stored(rarest)

    found = stored(
        texts.mapInArrow(
            _finder(_bit_table(keys), lengths, window_words),
            f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, n_words bigint, places {_PLACES}",
        ).withColumn("row", F.monotonically_increasing_id())
    )
    places = found.select("row", F.explode("places").alias("place")).select("row", "place.*")
    start = F.col("before") - F.col("offset")
    words = F.split("around", " ")
    occurrences = (
        places.join(keys, "shingle")
        .where((start >= 0) & (start + F.col("words") <= F.size(words)))
        .where(F.array_join(F.slice(words, F.greatest(start, F.lit(0)) + 1, F.col("words")), " ") == F.col("window"))
        .select("row", "window", (F.col("at") - F.col("offset")).alias("first"), "words")
    )
    hits = occurrences.groupBy("row").agg(
        F.array_distinct(
            F.flatten(F.collect_set(F.sequence("first", F.col("first") + F.col("words") - 1)))
        ).alias("hits")
    )
    items = (
        occurrences.select("row", "window").distinct().join(windows, "window")
        .groupBy("row").agg(F.sort_array(F.collect_set("item")).alias("items"))
    )
    return found.join(hits, "row", "left").join(items, "row", "left").select(
        "doc_id",
        "n_words",
        F.coalesce("hits", F.array().cast("array<int>")).alias("hits"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
    )


def _windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """``window`` (words joined by a space) and ``item`` for every window of every item."""
    words = F.regexp_extract_all(F.translate("text", _UPPER, _LOWER), F.lit(_WORD), 0)

    def cut(w: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(w) - (window_words - 1), F.lit(1)))
        return F.transform(starts, lambda i: F.array_join(F.slice(w, i, window_words), " "))

    return (
        benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item"), words.alias("w"))
        .where(F.size("w") > 0)
        .select("item", F.explode(cut(F.col("w"))).alias("window"))
        .distinct()
    )


def _bit_table(tokens: DataFrame) -> np.ndarray:
    """One bit for each value of a shingle's lowest bits; its size is the same for any input."""
    low = F.col("shingle").bitwiseAND((1 << BIT_TABLE_BITS) - 1)
    rows = (
        tokens.groupBy(F.shiftright(low, 5).cast("int").alias("at"))
        .agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), low.bitwiseAND(31).cast("int"))).alias("bits"))
        .collect()
    )
    table = np.zeros(1 << (BIT_TABLE_BITS - 5), dtype=np.uint32)
    for at, bits in rows:
        table[at] = bits
    return table


def _marked(table: np.ndarray, shingles: np.ndarray) -> np.ndarray:
    low = shingles & np.uint64((1 << BIT_TABLE_BITS) - 1)
    return (table[low >> np.uint64(5)] >> (low & np.uint64(31)).astype(np.uint32)) & np.uint32(1) != 0


def _window_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The shingles of each window with their offset; a short window is one shingle."""
    for batch in text_slices(batches, "window"):
        words = find_words(batch.column("window"), ALPHANUMERIC)
        hashes, sizes = word_hashes(words), np.diff(words.rows)
        for length in range(1, SHINGLE_WORDS + 1):
            shingles = shingle_hashes(hashes, length)
            row = words.row_of_word()[: len(shingles)]
            fits = starts_of_full_runs(words, length)
            fits &= (sizes[row] >= length) if length == SHINGLE_WORDS else (sizes[row] == length)
            at = np.flatnonzero(fits)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("window").take(pa.array(row[at])),
                    pa.array(sizes[row[at]].astype(np.int32)),
                    pa.array((at - words.rows[row[at]]).astype(np.int32)),
                    pa.array(shingles[at].view(np.int64)),
                ],
                names=["window", "words", "offset", "shingle"],
            )


def _counter(table: np.ndarray, lengths: list[int]) -> Callable:
    """Counts of the marked shingles, summed within each slice of texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            words = find_words(batch.column("text"), ALPHANUMERIC, lower=True)
            hashes = word_hashes(words)
            for length in lengths:
                shingles = shingle_hashes(hashes, length)
                chosen = _marked(table, shingles) & starts_of_full_runs(words, length)
                values, n = np.unique(shingles[chosen], return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(values.view(np.int64)), pa.array(n)], names=["shingle", "n"]
                )

    return count


def _finder(table: np.ndarray, lengths: list[int], window_words: int) -> Callable:
    """Each text's word count and the places of marked shingles, with the words around them."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            words = find_words(batch.column("text"), ALPHANUMERIC, lower=True)
            hashes, row = word_hashes(words), words.row_of_word()
            data, starts, ends = words.data.tobytes(), words.starts, words.ends
            places: list[list[dict]] = [[] for _ in range(batch.num_rows)]
            for length in lengths:
                shingles = shingle_hashes(hashes, length)
                for i in np.flatnonzero(_marked(table, shingles) & starts_of_full_runs(words, length)).tolist():
                    r = row[i]
                    begin = max(words.rows[r], i - window_words + length)
                    end = min(words.rows[r + 1], i + window_words)
                    around = b" ".join(
                        data[s:e] for s, e in zip(starts[begin:end].tolist(), ends[begin:end].tolist())
                    )
                    places[r].append(
                        {"shingle": int(shingles[i].view(np.int64)), "at": i - int(words.rows[r]),
                         "before": i - int(begin), "around": around.decode()}
                    )
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array(np.diff(words.rows).astype(np.int64)),
                    pa.array(places, type=_PLACES_TYPE),
                ],
                names=["doc_id", "n_words", "places"],
            )

    return find


_PLACES_TYPE = pa.list_(
    pa.struct([("shingle", pa.int64()), ("at", pa.int32()), ("before", pa.int32()), ("around", pa.string())])
)
