"""Removal of long word sequences that occur more than once in a corpus.

Every window of ``window_words`` consecutive words is dealt to a shard by its anchor, the short word shingle
with the least hash inside it. Equal windows have equal anchors, so all occurrences of a window meet in one
shard and each shard can be searched on its own, however many there are. Consecutive windows with one anchor
form a piece of text. Pieces whose anchor occurs only once in the corpus cannot repeat and are never moved, and
copies of a piece are counted and folded into one.

An anchor that stands in very many different surroundings would make a shard too large for one task. Its
windows are named by digest instead and counted one by one, which any number of tasks can share.

Each other shard builds a compressed FM-index of its pieces and streams the pieces through it: backward search gives
the matching statistics, and spans that occur at least twice over ``window_words`` words are reported.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelens.llm.fm_index import FmIndex, repeated_spans
from pricelens.llm.stored import stored
from pricelens.llm.wordspans import (
    NON_SPACE, Words, find_words, shingle_hashes, text_slices, word_hashes,
)

WINDOW_WORDS = 35
ANCHOR_WORDS = 8
SHARD_BYTES = 4 << 20
_PLACE_BITS = np.uint64(24)


def without_repeated_passages(
    documents: DataFrame, window_words: int = WINDOW_WORDS, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """``doc_id``, ``n_words``, ``removed`` and ``kept_text`` for every row of ``documents``.

    Needs ``doc_id`` and ``text``; other columns are ignored. Words are separated by ASCII white space. A word is
    removed if a window that covers it also starts at any other place of the corpus, in the same document or
    another; all windows are judged on the input. ``removed`` lists spans of removed words (``begin``, ``stop``),
    which may overlap, and ``kept_text`` is the other words joined by a space. A null text has no words. Equal
    rows with one ``doc_id`` are copies of each other, and rows with a null ``doc_id`` are left whole and not
    compared.
    """
    texts = documents.select("doc_id", "text")
    doc_id = documents.schema["doc_id"].dataType.simpleString()
    known = texts.where("doc_id is not null")
    anchors = stored(known.mapInArrow(_anchor_finder(window_words), f"doc_id {doc_id}, anchor bigint, begin int"))
    shared = anchors.groupBy("anchor").count().where("count > 1").select("anchor")
    begins = anchors.join(shared, "anchor", "left_semi").groupBy("doc_id").agg(F.collect_set("begin").alias("begins"))
    # Both joins read the same shuffled documents.
    by_id = texts.repartition("doc_id")
    pieces = stored(
        by_id.join(begins, "doc_id").mapInArrow(
            _piece_cutter(window_words), f"doc_id {doc_id}, begin int, anchor bigint, piece binary, words string"
        )
    )
    sizes = pieces.groupBy("anchor", "piece").agg(F.max(F.octet_length("words")).alias("size"))
    crowded = stored(sizes.groupBy("anchor").agg(F.sum("size").alias("size")).where(F.col("size") > shard_bytes).select("anchor"))
    distinct = lambda some: some.groupBy("anchor", "piece").agg(F.count("*").alias("copies"), F.max("words").alias("words"))
    searched = distinct(pieces.join(crowded, "anchor", "left_anti")).repartition("anchor")
    found = searched.sortWithinPartitions("anchor", "piece").mapInArrow(
        _shard_searcher(window_words), "piece binary, span_begin int, span_stop int"
    )
    spans = stored(found.union(_repeated_windows(distinct(pieces.join(crowded, "anchor", "left_semi")), window_words)))
    removed = (
        pieces.select("doc_id", "begin", "piece").join(spans, "piece")
        .select("doc_id", F.struct(
            (F.col("begin") + F.col("span_begin")).alias("begin"), (F.col("begin") + F.col("span_stop")).alias("stop")
        ).alias("span"))
        .groupBy("doc_id").agg(F.sort_array(F.collect_set("span")).alias("removed"))
    )
    span = "array<struct<begin: int, stop: int>>"
    return by_id.join(removed, "doc_id", "left").select(
        "doc_id", "text", F.coalesce("removed", F.array().cast(span)).alias("removed")
    ).mapInArrow(_remover, f"doc_id {doc_id}, n_words bigint, n_removed bigint, removed {span}, kept_text string")


def _repeated_windows(pieces: DataFrame, window_words: int) -> DataFrame:
    """Spans of the windows of ``pieces`` that occur at least twice, counted by digest."""
    windows = stored(pieces.select("piece", "copies", "words").mapInArrow(
        _window_namer(window_words), "piece binary, span_begin int, copies bigint, window binary"
    ))
    repeated = windows.groupBy("window").agg(F.sum("copies").alias("places")).where("places > 1").select("window")
    return windows.join(repeated, "window", "left_semi").select(
        "piece", "span_begin", (F.col("span_begin") + window_words).alias("span_stop")
    )


def _pieces(words: Words, window_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, end and anchor hash of every run of windows that share the place of their anchor."""
    anchors = shingle_hashes(word_hashes(words), ANCHOR_WORDS)
    none = np.zeros(0, dtype=np.int64)
    if len(words.starts) < window_words:
        return none, none, none
    # The place in the low bits lets the leftmost of equal anchors win.
    places = np.arange(len(anchors), dtype=np.uint64) & ((np.uint64(1) << _PLACE_BITS) - np.uint64(1))
    least, reach = (anchors >> _PLACE_BITS << _PLACE_BITS) | places, 1
    span = window_words - ANCHOR_WORDS + 1
    while reach * 2 <= span:
        least, reach = np.minimum(least[:-reach], least[reach:]), reach * 2
    count = len(words.starts) - window_words + 1
    least = np.minimum(least[:count], least[span - reach : span - reach + count])
    row_end = np.repeat(words.rows[1:], np.diff(words.rows))[:count]
    windows = np.flatnonzero(np.arange(count) + window_words <= row_end)
    if not len(windows):
        return none, none, none
    begins_run = np.ones(len(windows), dtype=bool)
    begins_run[1:] = (np.diff(windows) > 1) | (least[windows[1:]] != least[windows[:-1]])
    first = np.flatnonzero(begins_run)
    last = np.append(first[1:], len(windows)) - 1
    at = windows[first]
    ahead = ((least[at] - at.astype(np.uint64)) & ((np.uint64(1) << _PLACE_BITS) - np.uint64(1))).astype(np.int64)
    return at, windows[last] + window_words, anchors[at + ahead].view(np.int64)


def _anchor_finder(window_words: int) -> Callable:
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            words = find_words(batch.column("text"), NON_SPACE)
            begin, _, anchor = _pieces(words, window_words)
            row = np.searchsorted(words.rows, begin, side="right") - 1
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(row)), pa.array(anchor),
                 pa.array((begin - words.rows[row]).astype(np.int32))],
                names=["doc_id", "anchor", "begin"],
            )

    return find


def _piece_cutter(window_words: int) -> Callable:
    """The pieces that start at the given words; a piece's text goes along once per slice."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            words = find_words(batch.column("text"), NON_SPACE)
            begin, end, anchor = _pieces(words, window_words)
            row = np.searchsorted(words.rows, begin, side="right") - 1
            wanted = batch.column("begins")
            asked = np.unique(wanted.flatten().to_numpy() + np.repeat(words.rows[:-1], np.diff(_list_offsets(wanted))))
            chosen = np.isin(begin, asked)
            begin, end, anchor, row = begin[chosen], end[chosen], anchor[chosen], row[chosen]
            data, names, texts, seen = words.data.tobytes(), [], [], set()
            for a, b in zip(words.starts[begin].tolist(), words.ends[end - 1].tolist()):
                text = b" ".join(data[a:b].split())
                names.append(blake2b(text, digest_size=16).digest())
                texts.append(None if names[-1] in seen else text.decode())
                seen.add(names[-1])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(row)), pa.array((begin - words.rows[row]).astype(np.int32)),
                 pa.array(anchor), pa.array(names, pa.binary()), pa.array(texts, pa.string())],
                names=["doc_id", "begin", "anchor", "piece", "words"],
            )

    return cut


def _list_offsets(lists: pa.ListArray) -> np.ndarray:
    offsets = lists.offsets.to_numpy()
    return offsets - offsets[0]


def _window_namer(window_words: int) -> Callable:
    """A digest for every window of every piece."""

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "words"):
            words = find_words(batch.column("words"), NON_SPACE)
            counts = np.diff(words.rows) - window_words + 1
            row = np.repeat(np.arange(batch.num_rows), counts)
            begin = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
            first, data = words.rows[row] + begin, words.data.tobytes()
            places = zip(words.starts[first].tolist(), words.ends[first + window_words - 1].tolist())
            names = [blake2b(data[a:b], digest_size=16).digest() for a, b in places]
            yield pa.RecordBatch.from_arrays(
                [batch.column("piece").take(pa.array(row)), pa.array(begin.astype(np.int32)),
                 batch.column("copies").take(pa.array(row)), pa.array(names, pa.binary())],
                names=["piece", "span_begin", "copies", "window"],
            )

    return name


def _shard_searcher(window_words: int) -> Callable:
    """Repeated spans of the pieces of whole anchors, indexed in shards of about ``SHARD_BYTES``."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in _shards(batches):
            words = find_words(shard.column("words"), NON_SPACE)
            count, row = len(words.starts), words.row_of_word()
            # Symbol 0 ends every piece, so no match runs from one into the next.
            at = np.arange(count) + row
            symbols = np.zeros(count + shard.num_rows, dtype=np.int64)
            symbols[at] = np.unique(word_hashes(words), return_inverse=True)[1] + 1
            begins = words.rows[:-1] + np.arange(shard.num_rows)
            ends = words.rows[1:] + np.arange(shard.num_rows)
            weights = np.repeat(shard.column("copies").to_numpy(), np.diff(words.rows) + 1)
            index = FmIndex(symbols, 2 * window_words)
            piece, begin, stop = repeated_spans(index, weights, symbols, begins, ends, window_words)
            yield pa.RecordBatch.from_arrays(
                [shard.column("piece").take(pa.array(piece)), pa.array((begin - begins[piece]).astype(np.int32)),
                 pa.array((stop - begins[piece]).astype(np.int32))],
                names=["piece", "span_begin", "span_stop"],
            )

    return search


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join sorted batches into shards that never divide an anchor's pieces."""
    held: list[pa.RecordBatch] = []
    for batch in text_slices(batches, "words"):
        if held and sum(b.nbytes for b in held) >= SHARD_BYTES:
            last, anchors = held[-1].column("anchor")[-1].as_py(), batch.column("anchor").to_numpy()
            same = int((anchors == last).sum())
            held.append(batch.slice(0, same))
            if same == batch.num_rows:
                continue
            yield pa.concat_batches(held)
            held = []
            batch = batch.slice(same)
        held.append(batch)
    if held:
        yield pa.concat_batches(held)


def _remover(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches):
        counts, gone, texts = [], [], []
        for text, spans in zip(batch.column("text").cast(pa.binary()), batch.column("removed").to_pylist()):
            words, kept, after = (text.as_py() or b"").split(), [], 0
            for span in spans:
                kept += words[after : span["begin"]]
                after = max(after, span["stop"])
            kept += words[after:]
            counts.append(len(words))
            gone.append(len(words) - len(kept))
            texts.append(b" ".join(kept).decode())
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(gone, pa.int64()),
             batch.column("removed"), pa.array(texts, pa.string())],
            names=["doc_id", "n_words", "n_removed", "removed", "kept_text"],
        )
