"""An FM-index over a sequence of symbols, with a wavelet matrix for rank queries, searched in bulk."""

from __future__ import annotations

import numpy as np

_ONE = np.uint64(1)


class BitRanks:
    """A bit vector packed into 64-bit words, with the number of ones before each word."""

    def __init__(self, bits: np.ndarray) -> None:
        packed = np.packbits(bits, bitorder="little")
        self.words = np.zeros(len(bits) // 64 + 1, dtype=np.uint64)
        self.words.view(np.uint8)[: len(packed)] = packed
        self.before = np.concatenate(([0], np.cumsum(np.bitwise_count(self.words), dtype=np.int64)[:-1]))
        self.zeros = len(bits) - int(bits.sum())

    def ones(self, end: np.ndarray) -> np.ndarray:
        """Number of ones in ``bits[:end]``."""
        low = self.words[end >> 6] & ((_ONE << (end & 63).astype(np.uint64)) - _ONE)
        return self.before[end >> 6] + np.bitwise_count(low)


class FmIndex:
    """Backward search for patterns of up to ``depth`` symbols.

    ``symbols`` are integers from 0. Suffixes are sorted by their first ``depth`` symbols only, which is all
    that such patterns can tell apart.
    """

    def __init__(self, symbols: np.ndarray, depth: int) -> None:
        self.order = _suffix_order(symbols, depth)
        self.size = len(symbols)
        last = symbols[self.order - 1]
        self.smaller = np.concatenate(([0], np.cumsum(np.bincount(symbols))))
        self.levels = []
        for level in reversed(range(max(1, int(symbols.max()).bit_length()))):
            bits = (last >> level & 1).astype(bool)
            self.levels.append((level, BitRanks(bits)))
            last = np.concatenate((last[~bits], last[bits]))
        names = np.arange(len(self.smaller) - 1)
        self.first = self._place(names, np.zeros(len(names), dtype=np.int64))

    def extend(self, symbol: np.ndarray, begin: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The suffix ranges of patterns with ``symbol`` put in front, given those of the patterns."""
        base = self.smaller[symbol] - self.first[symbol]
        return base + self._place(symbol, begin), base + self._place(symbol, end)

    def _place(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        for level, ranks in self.levels:
            ones = ranks.ones(at)
            at = np.where(symbol >> level & 1, ranks.zeros + ones, at - ones)
        return at


def _suffix_order(symbols: np.ndarray, depth: int) -> np.ndarray:
    """Suffixes in order of their first ``depth`` symbols at least, by doubling the compared length."""
    rank, compared = symbols.astype(np.int64) + 1, 1
    while compared < depth:
        following = np.zeros(len(rank), dtype=np.int64)
        following[:-compared] = rank[compared:]
        distinct, rank = np.unique(rank * (int(rank.max()) + 1) + following, return_inverse=True)
        rank += 1
        compared *= 2
        if len(distinct) == len(rank):
            break
    return np.argsort(rank, kind="stable")


def repeated_spans(
    index: FmIndex, weights: np.ndarray, symbols: np.ndarray, begins: np.ndarray, ends: np.ndarray, threshold: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Maximal spans of texts that occur at least twice and have ``threshold`` symbols or more.

    Text ``t`` is ``symbols[begins[t]:ends[t]]``; ``weights`` says how often the text at each place of the index
    stands in the corpus. For the end of each text and then earlier ends, a match grows to the left while it
    occurs twice: its length is the matching statistic of that end. Gives text numbers, span begins and ends.
    """
    upto = np.concatenate(([0], np.cumsum(weights[index.order])))
    text = np.flatnonzero(ends - begins >= threshold)
    stop = ends[text].copy()
    at = stop.copy()
    low, high = np.zeros(len(text), dtype=np.int64), np.full(len(text), index.size)
    found = [np.zeros((3, 0), dtype=np.int64)]
    while len(text):
        new_low, new_high = index.extend(symbols[at - 1], low, high)
        grows = upto[new_high] - upto[new_low] >= 2
        at = np.where(grows, at - 1, at)
        whole = at == begins[text]
        over = ~grows | whole
        hit = over & (stop - at >= threshold)
        found.append(np.stack((text[hit], at[hit], stop[hit])))
        # A match that ended early leaves the windows that end before it; a whole one leaves none.
        stop = np.where(over, stop - 1, stop)
        at = np.where(over, stop, at)
        low, high = np.where(over, 0, new_low), np.where(over, index.size, new_high)
        goes_on = ~whole & (stop - begins[text] >= threshold)
        text, stop, at, low, high = (x[goes_on] for x in (text, stop, at, low, high))
    return tuple(np.concatenate(found, axis=1))
