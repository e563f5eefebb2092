"""Suffix and longest common prefix (LCP) arrays via prefix doubling (Manber and Myers, 1993)."""

import numpy as np


class SuffixArray:
    """Suffix array of an integer sequence, stored in ``order``. The last symbol must be unique.

    Step ``k`` ranks the suffixes by their first ``2^k`` symbols and sorts only those that are still
    tied, so a text without long repeats costs little more than one sort.
    """

    def __init__(self, symbols: np.ndarray):
        size = len(symbols)
        self.order = np.arange(size)
        self._ranks: list[np.ndarray] = []
        rank = np.zeros(size, np.int32)
        slots = np.arange(size)
        suffixes = np.arange(size)
        keys = symbols
        while len(slots):
            keys, suffixes = _sort_by_keys(keys, suffixes, size)
            self.order[slots] = suffixes
            is_first = np.append(True, keys[1:] != keys[:-1])
            rank = rank.copy()
            rank[suffixes] = new_ranks = np.maximum.accumulate(slots * is_first)
            tied = np.flatnonzero(~(is_first & np.append(is_first[1:], True)))
            slots, suffixes = slots[tied], suffixes[tied]
            keys = new_ranks[tied] * size + rank[suffixes + (1 << len(self._ranks))]
            self._ranks.append(rank)

    def common_prefixes(self) -> np.ndarray:
        """Return the LCP length of each suffix and the next one in ``order``."""
        left, right = self.order[:-1], self.order[1:]
        pairs = np.arange(len(left))
        tied_pairs_by_step = []
        for rank in self._ranks:
            pairs = pairs[rank[left[pairs]] == rank[right[pairs]]]
            tied_pairs_by_step.append(pairs)

        lcp = np.zeros(len(left), np.int64)
        for step in reversed(range(len(self._ranks))):
            rank = self._ranks[step]
            pairs = tied_pairs_by_step[step]
            offsets = lcp[pairs]
            can_extend = rank[left[pairs] + offsets] == rank[right[pairs] + offsets]
            lcp[pairs] = offsets + can_extend * (1 << step)
        return lcp


def _sort_by_keys(keys: np.ndarray, suffixes: np.ndarray, size: int) -> tuple:
    """Sort both arrays by ``keys``. For speed, pack each pair into one int64 when it fits."""
    bits = size.bit_length()
    if int(keys.max()).bit_length() + bits > 63:
        order = np.argsort(keys)
        return keys[order], suffixes[order]
    packed = np.sort((keys.astype(np.int64) << bits) | suffixes)
    return packed >> bits, packed & ((1 << bits) - 1)
