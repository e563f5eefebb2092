"""Linking 64-bit fingerprints within a Hamming radius, by vantage-point trees (Yianilos, 1993).

A node parts its points by their distance from a vantage point. By the triangle inequality, the
distances of two linked points differ by at most the radius. So if the inner branch reaches one
radius past the cut, every link lies whole in a branch, and no point need visit any other.

The overlap grows with the radius. Of two linked fingerprints, one half differs in at most half
the radius, so there is a tree for each half, with far less overlap than one tree would have. The
upper levels of both trees deal the points into overlapping shards; tasks grow the lower levels.
"""

from collections.abc import Iterator, Sequence
from itertools import batched, count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_ALL_BITS, _LOW_HALF = 2**64 - 1, 2**32 - 1
_LEAF_POINTS = 256
_CANDIDATES = 8
_SAMPLE_PER_SHARD = 128
_TILE_CELLS = 1 << 20


class Metric(NamedTuple):
    """Hamming distance over the bits of ``mask``, where sought pairs lie within ``radius``."""

    mask: int
    radius: int


class Split(NamedTuple):
    """A node's test. ``cost`` is the expected share of its pairs that remain in its branches."""

    cost: float
    metric: Metric
    vantage: np.uint64
    cut: int

    def branches(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Masks of the points of the inner and of the outer branch."""
        distances = np.bitwise_count(
            (points ^ self.vantage) & np.uint64(self.metric.mask)
        )
        return distances <= self.cut + self.metric.radius, distances > self.cut


def hamming_links(
    fingerprints: DataFrame,
    radius: int,
    shard_size: int = 8192,
    max_sample: int = 1 << 20,
) -> DataFrame:
    """Links (``a``, ``b``) that connect exactly what the pairs within ``radius`` bits connect.

    ``fingerprints`` is a stored table of distinct values of ``fingerprint``. Every pair is found,
    but a shard hands on only one link per point, so a dense cluster costs no more than its size.
    The upper levels are fitted to at most ``max_sample`` points. That affects only how even the
    shards are; where the sample is too thin for shards of ``shard_size``, they grow larger.
    """
    points = fingerprints.select("fingerprint")
    rate = min(1.0, _SAMPLE_PER_SHARD / shard_size, max_sample / max(points.count(), 1))
    chosen = F.pmod(F.xxhash64("fingerprint"), F.lit(1 << 40)) < rate * (1 << 40)
    sample = np.sort(
        _fingerprints_as_uint64(points.filter(chosen).limit(max_sample).toArrow())
    )
    shard_numbers = count()
    least = min(_SAMPLE_PER_SHARD, shard_size)
    trees = [
        _build_shard_tree(sample, _metrics(tree, radius), least, shard_numbers)
        for tree in (0, 1)
    ]

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for several in batched(batches, 32):
            values = _fingerprints_as_uint64(pa.Table.from_batches(several))
            for tree, root in enumerate(trees):
                for shard, own in _route_to_shards(root, values):
                    shards = np.full(len(own), 2 * shard + tree)
                    yield pa.record_batch(
                        {"shard": shards, "fingerprint": own.view(np.int64)}
                    )

    def search(shard: pa.Table) -> pa.Table:
        values = np.sort(_fingerprints_as_uint64(shard))
        roots = _connected_components(
            values, _metrics(shard["shard"][0].as_py() % 2, radius), radius
        )
        linked = np.flatnonzero(roots != np.arange(len(roots)))
        signed = values.view(np.int64)
        return pa.table({"a": signed[linked], "b": signed[roots[linked]]})

    shards = points.mapInArrow(deal, "shard long, fingerprint long")
    return shards.groupBy("shard").applyInArrow(search, "a long, b long").distinct()


def _fingerprints_as_uint64(table: pa.Table) -> np.ndarray:
    return table["fingerprint"].to_numpy().view(np.uint64)


def _metrics(tree: int, radius: int) -> list[Metric]:
    """A tree's own half, and all bits for the points that this half cannot tell apart."""
    return [Metric(_LOW_HALF << 32 * tree, radius // 2), Metric(_ALL_BITS, radius)]


def _best_split(points: np.ndarray, metrics: Sequence[Metric]) -> Split:
    """The test that leaves the fewest pairs, among those that shrink both branches."""
    probes = points[:: max(1, len(points) // 512)]
    vantages = points[np.linspace(0, len(points) - 1, _CANDIDATES).astype(int)]
    splits = []
    slots = 65 * np.arange(_CANDIDATES)[:, None]
    for metric in metrics:
        distances = np.bitwise_count(
            (vantages[:, None] ^ probes) & np.uint64(metric.mask)
        )
        counts = np.bincount((distances + slots).ravel(), minlength=65 * _CANDIDATES)
        within = counts.reshape(-1, 65).cumsum(axis=1) / len(probes)
        inner = within[:, metric.radius :]
        outer = 1 - within[:, : 65 - metric.radius]
        costs = np.where(np.maximum(inner, outer) <= 0.9, inner**2 + outer**2, np.inf)
        vantage, cut = np.unravel_index(costs.argmin(), costs.shape)
        splits.append(Split(costs[vantage, cut], metric, vantages[vantage], int(cut)))
    return min(splits)


def _build_shard_tree(
    sample: np.ndarray, metrics: Sequence[Metric], least: int, numbers: Iterator[int]
):
    """The upper levels: a shard number, or a split with its two subtrees.

    Here a split is worth making even if it repeats some pairs, because it bounds a shard's size.
    """
    if len(sample) <= least or (split := _best_split(sample, metrics)).cost > 1.25:
        return next(numbers)
    return split, *(
        _build_shard_tree(sample[side], metrics, least, numbers)
        for side in split.branches(sample)
    )


def _route_to_shards(node, points: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    if isinstance(node, int):
        yield node, points
    elif len(points):
        split, *subtrees = node
        for subtree, side in zip(subtrees, split.branches(points), strict=True):
            yield from _route_to_shards(subtree, points[side])


def find_close_pairs(
    points: np.ndarray, metrics: Sequence[Metric], radius: int
) -> Iterator[tuple]:
    """Arrays of positions within ``radius``, which include all pairs that satisfy ``metrics``."""
    pending = [np.arange(len(points))]
    while pending:
        members = pending.pop()
        own = points[members]
        if len(own) > _LEAF_POINTS and (split := _best_split(own, metrics)).cost < 0.9:
            pending += (members[side] for side in split.branches(own))
            continue
        step = max(1, _TILE_CELLS // max(len(own), 1))
        for first in range(0, len(own), step):
            distances = np.bitwise_count(own[first : first + step, None] ^ own[first:])
            left, right = np.divmod(
                np.flatnonzero(distances <= radius), len(own) - first
            )
            yield members[first + left[left < right]], members[
                first + right[left < right]
            ]


def _connected_components(
    points: np.ndarray, metrics: Sequence[Metric], radius: int
) -> np.ndarray:
    """For each point, the first one that close pairs connect it to, by union-find."""
    parents = np.arange(len(points))

    def roots(nodes: np.ndarray) -> np.ndarray:
        while not np.array_equal(above := parents[parents[nodes]], nodes):
            parents[nodes] = above
            nodes = above
        return nodes

    for left, right in find_close_pairs(points, metrics, radius):
        while len(left):
            left, right = roots(left), roots(right)
            left, right = left[left != right], right[left != right]
            np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))
    return roots(np.arange(len(points)))
