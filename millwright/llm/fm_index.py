"""An FM-index over a single shard, with search vectorized across many texts."""

from __future__ import annotations

import numpy as np

from millwright.llm.batches import offsets, find_run_starts
from millwright.llm.suffixes import lcp_array, suffix_array


class WaveletTree:
    """A sequence of small integers stored as one bit vector per bit position (wavelet matrix layout).

    Each block in a level packs 32 bits with the count of set bits before them. Ranges are arrays with
    one row of starts and one row of ends.
    """

    def __init__(self, values: np.ndarray):
        self._levels = []
        for shift in reversed(range(int(values.max()).bit_length())):
            bits = values & (1 << shift) != 0
            words = np.packbits(
                np.append(bits, np.zeros(32 - len(bits) % 32, bool)), bitorder="little"
            ).view("<u4")
            blocks = offsets(np.bitwise_count(words))[:-1] << 32 | words
            zeros = values.compress(~bits)
            self._levels.append((shift, blocks, len(zeros)))
            values = np.concatenate([zeros, values.compress(bits)])
        leaves = find_run_starts(values)
        self._leaf_start = np.zeros(values.max() + 1, np.int64)
        self._leaf_start[values[leaves]] = leaves

    def rank(self, values: np.ndarray, ranges: np.ndarray) -> np.ndarray:
        """Count the occurrences of each value before the start and before the end of its range."""
        for shift, blocks, zeros in self._levels:
            ones = _rank1(blocks, ranges)
            left = ranges - ones
            ranges = left + (values >> shift & 1) * (zeros + ones - left)
        return ranges - self._leaf_start[values]

    def smallest(self, ranges: np.ndarray) -> np.ndarray:
        """Return the minimum value in each range. Ranges must be non-empty."""
        minimums = np.zeros(ranges.shape[1], np.int64)
        for _, blocks, zeros in self._levels:
            ones = _rank1(blocks, ranges)
            left = ranges - ones
            bit = (left[0] == left[1]).astype(np.int64)
            minimums = 2 * minimums + bit
            ranges = left + bit * (zeros + ones - left)
        return minimums


class FmIndex:
    """An index of zero-terminated texts of positive symbols.

    ``doc_ranks`` orders the texts using small integers, lowest for the earliest. Neither the texts nor their
    suffix array are retained.
    """

    def __init__(self, symbols: np.ndarray, doc_ranks: np.ndarray):
        suffixes = suffix_array(symbols)
        self._transform = WaveletTree(symbols[suffixes - 1])
        self._ages = WaveletTree(
            np.repeat(doc_ranks, np.diff(np.flatnonzero(symbols == 0), prepend=-1))[
                suffixes
            ]
        )
        self._first_row = offsets(np.bincount(symbols))
        self._common = lcp_array(symbols, suffixes)
        self._around = _lcp_intervals(self._common)

    def matching_statistics(
        self, symbols: np.ndarray, doc_ranks: np.ndarray
    ) -> np.ndarray:
        """Return the length of the longest match in an earlier indexed text, starting at each query position.

        Each text is scanned right to left. The match is extended by one backward search step as long as its
        row range still includes an earlier text. Otherwise it is shortened to the prefix of the parent LCP interval.
        """
        match_lengths = np.zeros(len(symbols), np.int32)
        pos = np.flatnonzero(symbols == 0) - 1
        ranges = np.repeat(self._around[:, :1], len(pos), axis=1)
        length = np.zeros(len(pos), np.int32)
        while len(active := np.flatnonzero(symbols[pos])):
            pos = pos[active]
            ranges = ranges.take(active, axis=1)
            length = length[active]
            doc_ranks = doc_ranks[active]
            extended = self._prepend(symbols[pos], ranges)
            can_extend = (extended[0] < extended[1]) & (
                self._ages.smallest(extended) < doc_ranks
            )
            should_advance = can_extend | (length == 0)
            boundary = np.where(
                self._common[ranges[0]] >= self._common[ranges[1]], *ranges
            )
            ranges = np.where(can_extend, extended, self._around.take(boundary, axis=1))
            length = np.where(can_extend, length + 1, self._common[boundary])
            match_lengths[pos] = length
            pos = pos - should_advance
        return match_lengths

    def _prepend(self, symbols: np.ndarray, ranges: np.ndarray) -> np.ndarray:
        """Run one backward search step. A symbol missing from the index yields an empty range."""
        start, end = (
            self._first_row.take(symbols + step, mode="clip") for step in (0, 1)
        )
        is_indexed = start < end
        return (
            start + self._transform.rank(symbols.astype(np.int64) * is_indexed, ranges)
        ) * is_indexed


def _rank1(blocks: np.ndarray, positions: np.ndarray) -> np.ndarray:
    block = blocks.take(positions >> 5)
    return (block >> 32) + np.bitwise_count(block & ((1 << (positions & 31)) - 1))


def _lcp_intervals(lcp: np.ndarray) -> np.ndarray:
    """For each pair of adjacent rows, return the range of all rows that share their longest common prefix."""
    intervals = np.repeat([[0], [len(lcp) - 1]], len(lcp), axis=1)
    for length in np.flatnonzero(np.bincount(lcp))[1:]:
        boundaries = np.flatnonzero(lcp == length)
        shorter = np.flatnonzero(lcp < length)
        next_shorter = shorter.searchsorted(boundaries)
        intervals[0, boundaries], intervals[1, boundaries] = (
            shorter[next_shorter - 1],
            shorter[next_shorter],
        )
    return intervals
