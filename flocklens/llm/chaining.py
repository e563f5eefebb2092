"""Seed chaining and word-level alignment between two texts.

Chains are found with sum-of-gaps costs in O(n log n) (Abouelhoda and Ohlebusch, 2005). Gaps and
ends are aligned by greedy extension with an X-drop (Zhang, Schwartz, Wagner and Miller, 2000).
"""

from bisect import bisect_right
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache
from itertools import compress, count
from operator import ne
from typing import NamedTuple

import numpy as np

_GAP_COST = 0.125
_MAX_CONSECUTIVE_EDITS = 6
_EPSILON = 1e-6
# Memoise alignments: repetitive text yields one chain per repeat, each with the same context.
_remembered = lru_cache(maxsize=512)


class Match(NamedTuple):
    """An alignment of words ``start:end`` in a text to ``source_start:source_end`` in a source."""

    start: int
    end: int
    source_start: int
    source_end: int
    edits: int = 0

    @property
    def size(self) -> float:
        """The mean length of the two aligned spans."""
        return (self.end - self.start + self.source_end - self.source_start) / 2

    @property
    def identity(self) -> float:
        """The fraction of ``size`` that matches without edits."""
        return 1 - self.edits / self.size


class _MaxFenwickTree:
    """A Fenwick tree for prefix-maximum queries over (score, match index) entries."""

    _NONE = (float("-inf"), -1)

    def __init__(self, size: int):
        self._nodes = [self._NONE] * (size + 1)

    def offer(self, index: int, entry: tuple[float, int]) -> None:
        while index < len(self._nodes):
            self._nodes[index] = max(self._nodes[index], entry)
            index += index & -index

    def best(self, index: int) -> tuple[float, int]:
        entry = self._NONE
        while index:
            entry = max(entry, self._nodes[index])
            index -= index & -index
        return entry


def merge_anchors(anchors: Iterable[Sequence[int]]) -> list[Match]:
    """Merge overlapping or adjacent (position, source position, length) anchors per diagonal."""
    runs: list[list[int]] = []
    for offset, start, length in sorted((y - x, x, length) for x, y, length in anchors):
        if runs and runs[-1][0] == offset and start <= runs[-1][2]:
            runs[-1][2] = max(runs[-1][2], start + length)
        else:
            runs.append([offset, start, start + length])
    return sorted(
        Match(start, end, start + offset, end + offset) for offset, start, end in runs
    )


def chain_scores(runs: Sequence[Match]) -> tuple[list[float], list[int]]:
    """Return the score of the best chain ending at each run, and its predecessor index or -1.

    ``runs`` must be sorted by start. A chain's score is its matched word count minus a gap penalty
    for each word skipped in either text.
    """
    source_ends = sorted(run.source_end for run in runs)
    pending = sorted(range(len(runs)), key=lambda index: -runs[index].end)
    tree = _MaxFenwickTree(len(runs))
    scores = []
    predecessors = []
    for run in runs:
        while runs[pending[-1]].end <= run.start:
            ended_run = runs[index := pending.pop()]
            priority = scores[index] + _GAP_COST * (
                ended_run.end + ended_run.source_end
            )
            tree.offer(
                bisect_right(source_ends, ended_run.source_end), (priority, index)
            )
        priority, index = tree.best(bisect_right(source_ends, run.source_start))
        gain = priority - _GAP_COST * (run.start + run.source_start)
        scores.append(run.end - run.start + max(gain, 0))
        predecessors.append(index if gain > 0 else -1)
    return scores, predecessors


def chains(runs: Sequence[Match], max_gap: int) -> Iterator[list[Match]]:
    """Partition runs into chains, best first, splitting at gaps longer than ``max_gap`` words."""
    scores, predecessors = chain_scores(runs)
    unassigned = set(range(len(runs)))
    for index in sorted(unassigned, key=lambda index: -scores[index]):
        chain: list[Match] = []
        while index in unassigned and (
            not chain or _gap(runs[index], chain[-1]) <= max_gap
        ):
            unassigned.remove(index)
            chain.append(runs[index])
            index = predecessors[index]
        if chain:
            yield chain[::-1]


def _gap(earlier: Match, later: Match) -> int:
    return max(later.start - earlier.end, later.source_start - earlier.source_end)


class Aligner:
    """Aligns chains between two word lists, extending at most ``reach`` words past each end."""

    def __init__(
        self, words: Sequence, source: Sequence, min_identity: float, reach: int
    ):
        self._words = tuple(words)
        self._source = tuple(source)
        self._reach = reach
        # With this edit cost, an alignment scores above zero if and only if it meets min_identity.
        self._edit_cost = 1 / max(1 - min_identity, 1e-9) - 1e-9

    def align(self, chain: Iterable[Match]) -> Iterator[Match]:
        """Yield the alignments along the chain that meet ``min_identity``."""
        alignment = None
        for run in filter(self._is_exact, chain):
            if alignment and (merged := self._bridged(alignment, run)):
                alignment = merged
                continue
            if alignment:
                yield self._extended_right(alignment)
            alignment = self._extended_left(run)
        if alignment:
            yield self._extended_right(alignment)

    def through(self, run: Match, min_words: int) -> Match | None:
        """Return the best alignment around a run that meets ``min_words`` and ``min_identity``.

        ``align`` trims edit-heavy ends and stops at a cluster of edits, which can leave a match
        too short. This search prunes a path only when no words within ``reach`` could offset its
        edits. The alignment starts and ends on matching words. Returns None if none qualifies.
        """
        if not self._is_exact(run):
            return None
        x, end, y, source_end, _ = run
        right = (
            self._words[x : end + self._reach],
            self._source[y : source_end + self._reach],
        )
        if not (
            endpoints := _best_endpoints(
                self._before(run), right, min_words, self._edit_cost
            )
        ):
            return None
        (_, left_x, left_y, left_edits), (_, right_x, right_y, right_edits) = endpoints
        return Match(
            x - left_x, x + right_x, y - left_y, y + right_y, left_edits + right_edits
        )

    def _is_exact(self, run: Match) -> bool:
        words = self._words[run.start : run.end]
        return (
            len(words) == run.size
            and words == self._source[run.source_start : run.source_end]
        )

    def _before(self, run: Match) -> tuple[tuple, tuple]:
        """Return up to ``reach`` words preceding the run in each text, in reverse order."""
        words = self._words[max(0, run.start - self._reach) : run.start]
        source = self._source[max(0, run.source_start - self._reach) : run.source_start]
        return words[::-1], source[::-1]

    def _bridged(self, alignment: Match, run: Match) -> Match | None:
        start, end, source_start, source_end, edits = alignment
        gaps = self._words[end : run.start], self._source[source_end : run.source_start]
        if (gap_edits := _count_edits(*gaps, self._edit_cost)) is None:
            return None
        merged = Match(start, run.end, source_start, run.source_end, edits + gap_edits)
        return merged if merged.size >= merged.edits * self._edit_cost else None

    def _extended_left(self, run: Match) -> Match:
        x, y, edits = _extend_alignment(*self._before(run), self._edit_cost)
        return Match(
            run.start - x, run.end, run.source_start - y, run.source_end, edits
        )

    def _extended_right(self, alignment: Match) -> Match:
        start, end, source_start, source_end, edits = alignment
        words = self._words[end : end + self._reach]
        source = self._source[source_end : source_end + self._reach]
        x, y, extra_edits = _extend_alignment(words, source, self._edit_cost)
        return Match(start, end + x, source_start, source_end + y, edits + extra_edits)


def _common_prefix_length(words: tuple, source: tuple) -> int:
    return next(compress(count(), map(ne, words, source)), min(len(words), len(source)))


def _has_common_ngram(words: tuple, source: tuple, size: int) -> bool:
    if size < 1:
        return True
    if size > min(len(words), len(source)) or set(words).isdisjoint(source):
        return False
    return size == 1 or not set(_ngrams(words, size)).isdisjoint(_ngrams(source, size))


@_remembered
def _count_edits(words: tuple, source: tuple, edit_cost: float) -> int | None:
    """Count the edits in a global alignment, or return None if too many are consecutive."""
    points = _wavefront(words, source, edit_cost)
    return next(
        (edits for _, x, y, edits in points if x == len(words) and y == len(source)),
        None,
    )


@_remembered
def _extend_alignment(
    words: tuple, source: tuple, edit_cost: float
) -> tuple[int, int, int]:
    """Return (text length, source length, edits) for the best prefix alignment."""
    prefix_len = _common_prefix_length(words, source)
    # It takes at least this many consecutive matching words to offset the preceding edit.
    if not _has_common_ngram(
        words[prefix_len:], source[prefix_len:], int(edit_cost + _EPSILON) - 1
    ):
        return prefix_len, prefix_len, 0
    return max(_wavefront(words, source, edit_cost, goal=prefix_len))[1:]


@_remembered
def _best_endpoints(
    left: tuple, right: tuple, min_words: int, edit_cost: float
) -> tuple | None:
    """Find the best left and right endpoints that span at least ``min_words`` and score >= 0."""
    prefixes = [(*pair, _common_prefix_length(*pair)) for pair in (left, right)]
    if sum(n for _, _, n in prefixes) < min_words:
        if not any(
            _has_common_ngram(words[n:], source[n:], 1) for words, source, n in prefixes
        ):
            return None
    left_bounds = _score_bounds(*left, edit_cost)
    right_bounds = _score_bounds(*right, edit_cost)
    left_slack = _opposite_side_bounds(right_bounds, len(left_bounds), min_words)
    if not len(left_lengths := np.flatnonzero(left_bounds + left_slack >= 0)):
        return None
    right_slack = _opposite_side_bounds(left_bounds, len(right_bounds), min_words)
    right_lengths = np.flatnonzero(right_bounds + right_slack >= 0)
    min_score = -_score_upper_bound(
        left[0][::-1] + right[0], left[1][::-1] + right[1], edit_cost
    )
    left_ends, right_ends = (
        _match_endpoints(
            words[:max_length], source, edit_cost, min_score, -float(slack[max_length])
        )
        for (words, source), max_length, slack in (
            (left, left_lengths[-1], left_slack),
            (right, right_lengths[-1], right_slack),
        )
    )
    candidates = [
        (a[0] + b[0], a, b)
        for a in left_ends
        for b in right_ends
        if a[1] + b[1] >= min_words
    ]
    return max(candidates)[1:] if candidates and max(candidates)[0] >= 0 else None


def _opposite_side_bounds(
    other_bounds: np.ndarray, num_lengths: int, min_words: int
) -> np.ndarray:
    """For each length of one side, bound the other side's score given ``min_words`` in total."""
    suffix_max = np.append(np.maximum.accumulate(other_bounds[::-1])[::-1], -np.inf)
    return suffix_max.take(
        np.arange(min_words, min_words - num_lengths, -1), mode="clip"
    )


def _score_bounds(words: tuple, source: tuple, edit_cost: float) -> np.ndarray:
    """Return an upper bound on the score of each prefix of ``words``.

    The bound uses the longest common subsequence (LCS) with ``source``, computed with a bit-parallel
    algorithm (Hyyrö, 2004). Each carry out of the row increases the LCS length by one.
    """
    match_masks = dict.fromkeys(words, 0)
    carry = 1 << len(source)
    for position, word in enumerate(source):
        if word in match_masks:
            match_masks[word] |= 1 << position
    row = carry - 1
    increments = bytearray(len(words) + 1)
    for length, word in enumerate(words, 1):
        if matches := row & match_masks[word]:
            row = (row + matches) | (row - matches)
            if row >= carry:
                row, increments[length] = row - carry, 1
    lcs_lengths = np.frombuffer(increments, np.uint8).cumsum(dtype=np.int64)
    return lcs_lengths - (edit_cost - 1) * (np.arange(len(lcs_lengths)) - lcs_lengths)


def _ngrams(words: tuple, size: int) -> Iterator[tuple]:
    return zip(*[words[n:] for n in range(size)])


def _score_upper_bound(words: tuple, source: tuple, edit_cost: float) -> float:
    """Bound the score of any alignment: a run only adds the length that exceeds the edit cost."""
    size = min(int(edit_cost + _EPSILON), len(words))
    counts = Counter(_ngrams(words, size))
    source_counts = Counter(_ngrams(source, size))
    return edit_cost + sum(
        min(counts[ngram], source_counts[ngram])
        for ngram in counts.keys() & source_counts.keys()
    )


def _match_endpoints(
    words: tuple, source: tuple, edit_cost: float, min_score: float, goal: float
) -> list[tuple]:
    """Return the best wavefront point at each x that does not end in an edit.

    A single matching word after several edits is treated as spurious and is not an endpoint.
    """
    first, *points = _wavefront(words, source, edit_cost, min_score, goal)
    prefix_len = first[1]
    endpoints = {first[1]: first}
    for point in points:
        _, x, y, edits = point
        if x and y and words[x - 1] == source[y - 1]:
            if max(x, y) - edits - prefix_len >= min(edits, 2):
                endpoints[x] = max(endpoints.get(x, point), point)
    return list(endpoints.values())


def _wavefront(
    words: tuple,
    source: tuple,
    edit_cost: float,
    min_score: float | None = None,
    goal: float = -np.inf,
) -> Iterator[tuple[float, int, int, int]]:
    """Yield the furthest-reaching point (score, x, y, edits) for each diagonal and edit count.

    A path is pruned when its score falls below ``min_score`` or, if that is None, by the X-drop
    rule. It is also pruned when too few words remain to offset another edit and score ``goal``.
    """
    x_drop = _MAX_CONSECUTIVE_EDITS * (edit_cost - 1)
    width = len(words)
    height = len(source)
    front, edits, best_score = {0: 0}, 0, 0.0
    while front:
        next_front: dict[int, int] = {}
        penalty = edits * edit_cost
        min_total_length = 2 * (goal + penalty + edit_cost - _EPSILON) - 1
        min_diagonal = min_total_length - 2 * height
        max_diagonal = 2 * width - min_total_length
        for diagonal, x in front.items():
            y = x - diagonal
            if x > width or y > height:
                continue
            while x < width and y < height and words[x] == source[y]:
                x, y = x + 1, y + 1
            score = (x + y) / 2 - penalty
            if score > best_score:
                best_score = score
            yield score, x, y, edits
            is_active = (
                (best_score - score < x_drop)
                if min_score is None
                else (score >= min_score)
            )
            if is_active and min_diagonal <= diagonal <= max_diagonal:
                if next_front.get(diagonal - 1, -1) < x:
                    next_front[diagonal - 1] = x
                if next_front.get(diagonal, -1) <= x:
                    next_front[diagonal] = x + 1
                # Diagonals are visited in ascending order, so the next one has no entry yet.
                next_front[diagonal + 1] = x + 1
        front, edits = next_front, edits + 1
