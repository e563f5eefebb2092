"""Build match chains for every pair of documents that share a seed.

Duplicated text matches at every word, so matches are shuffled as packed arrays, bucketed by
document pair, then merged into runs. Most pairs have a single run, which forms a chain by itself.
"""

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from flocklens.llm.anchors import (
    ANCHOR_DTYPE,
    ANCHORS_PER_ROW,
    group_start_mask,
    pack_records,
    unpack_records,
)
from flocklens.llm.chaining import Match, chains
from flocklens.llm.texts import mix64, sort_order

_ANCHORS_PER_BUCKET = 1 << 18
_BUCKETS_PER_PARTITION = 4
_PAIR_FIELDS = [("doc_id", "int64"), ("source_id", "int64")]
_CHAINS_SCHEMA = pa.schema(
    _PAIR_FIELDS
    + [
        (name, "int32")
        for name in ("low", "high", "position", "source_position", "span")
    ]
    + [("chains", pa.list_(pa.list_(pa.list_(pa.int32()))))]
)


def chain_matches(anchors: DataFrame, max_extension: int) -> DataFrame:
    """Build chains from a materialized table of anchors.

    Each row holds a pair's ``chains`` that need source words ``low:high``. Each run is (start, end,
    start within that excerpt). All runs lie within ``span`` words of the row's two positions.
    """
    n_partitions = int(anchors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_buckets = anchors.count() * ANCHORS_PER_ROW // _ANCHORS_PER_BUCKET
    n_buckets = max(n_buckets, _BUCKETS_PER_PARTITION * n_partitions)

    def assign_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _bucket_anchors(unpack_records(batch["anchors"]), n_buckets)
            for batch in batches
        )

    def build_chains(bucket: pa.Table) -> pa.Table:
        return _chain_bucket(unpack_records(bucket["anchors"]), max_extension)

    packed = anchors.mapInArrow(assign_buckets, "bucket long, anchors binary")
    return packed.groupBy("bucket").applyInArrow(
        build_chains, from_arrow_schema(_CHAINS_SCHEMA)
    )


def _bucket_anchors(anchors: np.ndarray, n_buckets: int) -> pa.RecordBatch:
    """Hash-partition anchors by document pair and pack them by bucket."""
    pair_hashes = mix64(
        mix64(anchors["doc_id"].view(np.uint64)) + anchors["source_id"].view(np.uint64)
    )
    bucket_ids = ((pair_hashes >> 32) * n_buckets >> 32).view(np.int64)
    order = sort_order(bucket_ids)
    starts = np.flatnonzero(np.diff(bucket_ids.take(order), prepend=-1))
    packed = pack_records(anchors.take(order), starts)
    return pa.record_batch({"bucket": bucket_ids[order[starts]], "anchors": packed})


def _merge_anchors_by_pair(anchors: np.ndarray) -> np.ndarray:
    """Merge anchors into runs, sorted by pair (a vectorised ``chaining.merge_anchors``)."""
    diagonals = anchors["source_position"] - anchors["position"]
    order = sort_order(
        anchors["doc_id"], anchors["source_id"], diagonals, anchors["position"]
    )
    anchors = anchors.take(order)
    is_new_diagonal = np.diff(diagonals.take(order), prepend=0) != 0
    starts = (
        np.cumsum(group_start_mask(anchors, "doc_id", "source_id") | is_new_diagonal)
        << 32
        | anchors["position"]
    )
    ends = np.maximum.accumulate(starts + anchors["size"])
    run_offsets = np.flatnonzero(np.append(True, starts[1:] > ends[:-1]))
    runs = anchors.take(run_offsets)
    runs["size"] = np.maximum.reduceat(ends, run_offsets) - starts[run_offsets]
    return runs


def _chain_bucket(anchors: np.ndarray, max_extension: int) -> pa.Table:
    runs = _merge_anchors_by_pair(anchors)
    pair_offsets = np.flatnonzero(group_start_mask(runs, "doc_id", "source_id"))
    counts = np.diff(pair_offsets, append=len(runs))
    rows = [
        row
        for offset, count in zip(
            pair_offsets[counts > 1], counts[counts > 1], strict=True
        )
        for row in _chain_pair(runs[offset : offset + count].tolist(), max_extension)
    ]
    multi_run = pa.Table.from_struct_array(pa.array(rows, pa.struct(_CHAINS_SCHEMA)))
    return pa.concat_tables(
        [
            _single_run_chains(runs.take(pair_offsets[counts == 1]), max_extension),
            multi_run,
        ]
    )


def _chain_pair(runs: list[tuple], max_extension: int) -> Iterator[tuple]:
    matches = sorted(Match(x, x + size, y, y + size) for _, _, y, size, x in runs)
    by_range = defaultdict(list)
    for chain in chains(matches, 2 * max_extension):
        low, high = (
            chain[0].source_start - max_extension,
            chain[-1].source_end + max_extension,
        )
        low, high = _snap_range_to_grid(
            low, high, max(0, (high - low).bit_length() - 3)
        )
        by_range[max(0, low), high].append(chain)
    for (low, high), group in by_range.items():
        x, y = min(chain[0].start for chain in group), min(
            chain[0].source_start for chain in group
        )
        span = max(max(chain[-1].end - x, chain[-1].source_end - y) for chain in group)
        relative_chains = [
            [[*run[:2], run.source_start - low] for run in chain] for chain in group
        ]
        yield *runs[0][:2], low, high, x, y, span, relative_chains


def _single_run_chains(runs: np.ndarray, max_extension: int) -> pa.Table:
    doc_ids, source_ids, y, sizes, x = (
        runs[name].copy() for name in ANCHOR_DTYPE.names
    )
    _, bit_lengths = np.frexp(sizes + 2 * max_extension)
    low, high = _snap_range_to_grid(
        y - max_extension, y + sizes + max_extension, np.maximum(0, bit_lengths - 3)
    )
    low = np.maximum(0, low)
    unit_offsets = np.arange(len(runs) + 1, dtype=np.int32)
    nested = np.column_stack([x, x + sizes, y - low]).ravel()
    for offsets in 3 * unit_offsets, unit_offsets, unit_offsets:
        nested = pa.ListArray.from_arrays(offsets, nested)
    return pa.table(
        [doc_ids, source_ids, low, high, x, y, sizes, nested], schema=_CHAINS_SCHEMA
    )


def _snap_range_to_grid(
    low: int | np.ndarray, high: int | np.ndarray, bits: int | np.ndarray
) -> tuple:
    """Widen a range to a grid of 2^``bits`` words, which should be about a sixth of its length.

    This limits an n-word source's excerpts to O(n log n) words, however many documents match it.
    """
    step = 1 << bits
    return low - low % step, high + -high % step
