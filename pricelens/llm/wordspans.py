"""Vectorised word scanning of Arrow text columns, for operators that run inside ``mapInArrow``.

Texts stay in Arrow's contiguous UTF-8 buffer: words are found with byte masks and hashed eight
bytes at a time, so the cost per word is a few numpy operations and no Python object is made for it.
Long batches are cut into row slices of bounded size, which bounds the memory of a task.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SLICE_BYTES = 4 << 20

_BYTES = np.arange(256)
#: Bytes that belong to a word: everything but ASCII white space.
NON_SPACE = ~((_BYTES == 0x20) | ((_BYTES >= 0x09) & (_BYTES <= 0x0D)))
#: Bytes that belong to a word: ASCII letters and digits, and all bytes of non-ASCII characters.
ALPHANUMERIC = (
    ((_BYTES >= 0x30) & (_BYTES <= 0x39))
    | ((_BYTES >= 0x41) & (_BYTES <= 0x5A))
    | ((_BYTES >= 0x61) & (_BYTES <= 0x7A))
    | (_BYTES >= 0x80)
)
_LOWER = np.where((_BYTES >= 0x41) & (_BYTES <= 0x5A), _BYTES + 32, _BYTES).astype(np.uint8)

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_MIXER = np.uint64(0xD6E8FEB86659FD93)
_SHIFT = np.uint64(32)
_LOW_BYTES = np.array([(1 << (8 * n)) - 1 for n in range(9)], dtype=np.uint64)


class Words(NamedTuple):
    """The words of several rows: word ``i`` is ``data[starts[i]:ends[i]]``; row ``r`` holds the
    words ``rows[r]`` to ``rows[r + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    rows: np.ndarray

    def row_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.rows) - 1), np.diff(self.rows))


def text_slices(
    batches: Iterator[pa.RecordBatch], column: str = "text", max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of whole rows whose texts take about ``max_bytes``."""
    for batch in batches:
        if batch.num_rows == 0:
            continue
        _, offsets = text_buffer(batch.column(column))
        marks = np.searchsorted(offsets, np.arange(max_bytes, offsets[-1], max_bytes))
        edges = np.unique(np.concatenate(([0], marks, [batch.num_rows])))
        for begin, end in zip(edges[:-1].tolist(), edges[1:].tolist()):
            yield batch.slice(begin, end - begin)


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and its row offsets; a null row is an empty text."""
    if texts.null_count:
        texts = texts.fill_null("")
    wide = pa.types.is_large_string(texts.type)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64 if wide else np.int32)
    offsets = offsets[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, dtype=np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def find_words(texts: pa.Array, word_bytes: np.ndarray, lower: bool = False) -> Words:
    """All words of a text column; ``lower`` maps A-Z to a-z."""
    data, offsets = text_buffer(texts)
    inside = word_bytes[data]
    begins, finishes = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    finishes[:-1] &= ~inside[1:]
    filled = np.diff(offsets) > 0
    first, last = offsets[:-1][filled], offsets[1:][filled] - 1
    begins[first] = inside[first]
    finishes[last] = inside[last]
    starts = np.flatnonzero(begins)
    return Words(
        _LOWER[data] if lower else data,
        starts,
        np.flatnonzero(finishes) + 1,
        np.searchsorted(starts, offsets),
    )


def word_hashes(words: Words) -> np.ndarray:
    """A 64-bit hash of each word."""
    lanes = np.ndarray(
        shape=(len(words.data) + 1,),
        dtype="<u8",
        buffer=np.concatenate((words.data, np.zeros(8, dtype=np.uint8))),
        strides=(1,),
    )
    left = words.ends - words.starts
    hashes = _mixed(lanes[words.starts] & _LOW_BYTES[np.minimum(left, 8)], left.astype(np.uint64))
    at = 8
    longer = np.flatnonzero(left > at)
    while len(longer):
        lane = lanes[words.starts[longer] + at] & _LOW_BYTES[np.minimum(left[longer] - at, 8)]
        hashes[longer] = _mixed(lane, hashes[longer])
        at += 8
        longer = longer[left[longer] > at]
    return hashes


def _mixed(value: np.ndarray, state: np.ndarray) -> np.ndarray:
    mixed = (value ^ (state * _MIXER)) * _MULTIPLIER
    mixed ^= mixed >> _SHIFT
    mixed *= _MIXER
    mixed ^= mixed >> _SHIFT
    return mixed


def shingle_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """The hash of every run of ``length`` consecutive words, rows not regarded."""
    count = max(0, len(hashes) - length + 1)
    state = np.full(count, length, dtype=np.uint64)
    for i in range(length):
        state = _mixed(hashes[i : i + count], state)
    return state


def starts_of_full_runs(words: Words, length: int) -> np.ndarray:
    """Whether ``length`` consecutive words of one row start at each word that has a shingle."""
    count = max(0, len(words.starts) - length + 1)
    row_end = np.repeat(words.rows[1:], np.diff(words.rows))[:count]
    return np.arange(count) + length <= row_end
