"""An FM-index (Ferragina and Manzini, 2000) over one shard, with vectorized phrase search.

The text is an array of symbols terminated by ``SEPARATOR``. Phrases never contain a separator, so
a match cannot span one.
"""

from __future__ import annotations

import numpy as np

from dispatchlens.llm.arrays import sizes_to_offsets, parent_indices, concat_ranges

SEPARATOR = 0
SUFFIX_SAMPLE_INTERVAL = 8


class RankBitVector:
    """A packed bit vector with constant-time rank queries."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self._words = np.pad(packed, (0, 8 - len(packed) % 8)).view("<u8")
        self._ones_before = sizes_to_offsets(np.bitwise_count(self._words))
        self.zeros = len(bits) - int(self._ones_before[-1])

    def at(self, positions: np.ndarray) -> np.ndarray:
        """Return the bit at each position."""
        return (self._words[positions >> 6] & self._masks(positions)) != 0

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the set bits before each position."""
        lower_bits = self._words[positions >> 6] & (
            self._masks(positions) - np.uint64(1)
        )
        return self._ones_before[positions >> 6] + np.bitwise_count(lower_bits)

    @staticmethod
    def _masks(positions: np.ndarray) -> np.ndarray:
        return np.uint64(1) << (positions & 63).astype(np.uint64)


class WaveletTree:
    """A wavelet tree stored as one bit vector per level (the wavelet matrix layout).

    Levels start at the least significant bit, so the symbols are sorted after the last level.
    """

    def __init__(self, symbols: np.ndarray, max_symbol: int):
        self._levels = []
        for bit in range(max_symbol.bit_length()):
            is_set = (symbols >> bit & 1).astype(bool)
            self._levels.append(RankBitVector(is_set))
            symbols = np.concatenate(
                [symbols.compress(~is_set), symbols.compress(is_set)]
            )

    def sorted_rank(
        self, positions: np.ndarray, symbols: np.ndarray | None = None
    ) -> np.ndarray:
        """For each symbol and position, count all smaller symbols plus earlier equal ones.

        If ``symbols`` is omitted, use the symbol stored at each position.
        """
        for bit, level in enumerate(self._levels):
            is_set = level.at(positions) if symbols is None else symbols >> bit & 1
            ones_before = level.rank(positions)
            positions = np.where(
                is_set, level.zeros + ones_before, positions - ones_before
            )
        return positions


class FmIndex:
    """A full-text index made of the Burrows-Wheeler transform and a sampled suffix array."""

    def __init__(self, text: np.ndarray, max_symbol: int):
        suffix_array = build_suffix_array(text)
        bwt = text[suffix_array - 1]
        # Also sample suffixes that follow a separator, so LF-mapping never has to cross one.
        is_sampled = (suffix_array % SUFFIX_SAMPLE_INTERVAL == 0) | (bwt == SEPARATOR)
        self._size = len(text)
        self._preceding = WaveletTree(bwt, max_symbol)
        self._sampled = RankBitVector(is_sampled)
        self._samples = suffix_array.compress(is_sampled)

    def find(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each match's phrase index and start. Phrases are rows padded with separators."""
        low = np.zeros(len(phrases), np.int64)
        high = np.full(len(phrases), self._size)
        for symbols in phrases.T[::-1]:
            active = np.flatnonzero((low < high) & (symbols != SEPARATOR))
            low[active] = self._preceding.sorted_rank(low[active], symbols[active])
            high[active] = self._preceding.sorted_rank(high[active], symbols[active])
        return parent_indices(high - low), self._locate(concat_ranges(low, high - low))

    def _locate(self, rows: np.ndarray) -> np.ndarray:
        """Resolve suffix array rows to text positions by LF-mapping back to a sampled suffix."""
        starts = np.empty(len(rows), np.int64)
        pending = np.arange(len(rows))
        for steps in range(SUFFIX_SAMPLE_INTERVAL):
            is_sampled = self._sampled.at(rows)
            starts[pending[is_sampled]] = (
                self._samples[self._sampled.rank(rows[is_sampled])] + steps
            )
            pending = pending[~is_sampled]
            rows = self._preceding.sorted_rank(rows[~is_sampled])
        return starts


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling. Separators are ordered by position."""
    suffix_array = np.argsort(text, kind="stable")
    rows = np.arange(len(text))
    suffixes = suffix_array
    keys = text[suffix_array]
    is_group_start = np.append(True, keys[1:] != keys[:-1]) | (keys == SEPARATOR)
    rank = np.empty(len(text), np.int64)
    prefix_length = 1
    while True:
        rank[suffixes] = np.maximum.accumulate(rows * is_group_start)
        tied = np.flatnonzero(~(is_group_start & np.append(is_group_start[1:], True)))
        if not len(tied):
            return suffix_array
        rows, suffixes = rows[tied], suffixes[tied]
        keys = rank[suffixes] * len(text) + rank[suffixes + prefix_length]
        sort_order = np.argsort(keys)
        suffixes = suffixes[sort_order]
        keys = keys[sort_order]
        suffix_array[rows] = suffixes
        is_group_start = np.append(True, keys[1:] != keys[:-1])
        prefix_length *= 2
