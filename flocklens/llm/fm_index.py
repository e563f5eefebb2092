"""FM-index over integer symbols (Ferragina and Manzini, 2000) with vectorized batch queries."""

import numpy as np

from flocklens.llm.suffixes import SuffixArray
from flocklens.llm.texts import sizes_to_offsets

NO_SYMBOL = -1


class BitVector:
    """Packed bit vector with a cumulative popcount per 64-bit block for rank queries."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self._blocks = np.append(packed, np.zeros(8 - len(packed) % 8, np.uint8)).view(
            "<u8"
        )
        self._ones_before = sizes_to_offsets(np.bitwise_count(self._blocks))
        self.zeros = len(bits) - int(self._ones_before[-1])

    def __getitem__(self, positions: np.ndarray) -> np.ndarray:
        return (
            (self._blocks[positions >> 6] >> (positions & 63).astype(np.uint64)) & 1
        ) == 1

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of set bits before each position."""
        block_ids = positions >> 6
        low_mask = (np.uint64(1) << (positions & 63).astype(np.uint64)) - np.uint64(1)
        return self._ones_before[block_ids] + np.bitwise_count(
            self._blocks[block_ids] & low_mask
        )


class WaveletTree:
    """Wavelet tree that answers rank and access queries in one step per symbol bit.

    The nodes of a level share one bit vector, zero branches first (Claude and Navarro, 2012).
    """

    def __init__(self, symbols: np.ndarray):
        alphabet_size = int(symbols.max()) + 1
        symbols = symbols.astype(np.min_scalar_type(alphabet_size))
        self._levels: list[tuple[int, BitVector]] = []
        for shift in reversed(range((alphabet_size - 1).bit_length())):
            bits = (symbols & (1 << shift)) != 0
            self._levels.append((1 << shift, BitVector(bits)))
            symbols = np.concatenate([symbols.compress(~bits), symbols.compress(bits)])
        run_starts = np.flatnonzero(np.append(True, symbols[1:] != symbols[:-1]))
        self._leaf_starts = np.zeros(alphabet_size, np.int64)
        self._leaf_starts[symbols[run_starts]] = run_starts

    @staticmethod
    def _descend(
        level: BitVector, bits: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        ones_before = level.rank(positions)
        return np.where(bits, level.zeros + ones_before, positions - ones_before)

    def rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count each symbol's occurrences before its position. Symbols must exist in the tree."""
        for bit, level in self._levels:
            positions = self._descend(level, (symbols & bit) != 0, positions)
        return positions - self._leaf_starts[symbols]

    def access(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the symbol and its rank at each position."""
        symbols = np.zeros(len(positions), np.int64)
        for bit, level in self._levels:
            bits = level[positions]
            symbols += bits * bit
            positions = self._descend(level, bits, positions)
        return symbols, positions - self._leaf_starts[symbols]


class FMIndex:
    """FM-index of a text, which must contain every symbol from 1 to its maximum.

    Stores the Burrows-Wheeler transform and a suffix array sampled every ``sample_rate`` text
    positions.
    """

    def __init__(self, text: np.ndarray, sample_rate: int = 8):
        text = np.append(text, 0)
        suffix_array = SuffixArray(text).order
        self._smaller = sizes_to_offsets(np.bincount(text))
        self._preceding = WaveletTree(text[suffix_array - 1])
        is_sampled = suffix_array % sample_rate == 0
        self._is_sampled = BitVector(is_sampled)
        self._samples = suffix_array[is_sampled]

    def find(self, patterns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the pattern index and text position of every match.

        ``patterns`` has one pattern per row, with shorter patterns padded with ``NO_SYMBOL``.
        """
        pattern_ids, (low, high) = self._search(patterns)
        counts = high - low
        rows = np.arange(counts.sum()) + np.repeat(
            low - sizes_to_offsets(counts)[:-1], counts
        )
        return np.repeat(pattern_ids, counts), self._locate(rows)

    def _search(self, patterns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return matching pattern indices and their suffix array ranges using backward search."""
        pattern_ids = np.arange(len(patterns))
        ranges = np.repeat([[0], [self._smaller[-1]]], len(patterns), axis=1)
        for column in patterns.T[::-1]:
            active = np.flatnonzero(column[pattern_ids] != NO_SYMBOL)
            symbols = column[pattern_ids[active]]
            ranks = self._preceding.rank(symbols, ranges[:, active])
            ranges[:, active] = self._smaller[symbols] + ranks
            has_match = ranges[0] < ranges[1]
            pattern_ids = pattern_ids[has_match]
            ranges = ranges[:, has_match]
        return pattern_ids, ranges

    def _locate(self, rows: np.ndarray) -> np.ndarray:
        """Resolve suffix array rows to text positions by LF-mapping back to a sampled position."""
        positions = np.empty_like(rows)
        pending = np.arange(len(rows))
        steps = 0
        while len(pending):
            is_sampled = self._is_sampled[rows]
            sampled_positions = self._samples[self._is_sampled.rank(rows[is_sampled])]
            positions[pending[is_sampled]] = sampled_positions + steps
            symbols, ranks = self._preceding.access(rows[~is_sampled])
            rows = self._smaller[symbols] + ranks
            pending = pending[~is_sampled]
            steps = steps + 1
        return positions
