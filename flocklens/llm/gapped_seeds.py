"""Lossless gapped seeds: short word matches with at most one edit, found wherever the edits fall.

For example, ten edits in 50 words leave 40 matching words in eleven runs, so some pair of adjacent
runs totals at least seven words. Either the first or the last four are contiguous (the core); the
other three are among the four adjacent words (the flank). All cores are hash-partitioned into
buckets, along with a one-byte signature per flank word. Within a bucket, seeds are generated by
dropping each flank word in turn, and each seed is matched to its first occurrence (see
``seed_join``).
"""

from collections.abc import Iterator
from functools import partial
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from flocklens.llm.anchors import make_records
from flocklens.llm.batches import map_slices
from flocklens.llm.seed_join import (
    CORE_DTYPE,
    BUCKETED_CORES_SCHEMA,
    bucket_count,
    partition_cores,
    first_occurrence_rows,
    join_cores,
)
from flocklens.llm.texts import SpanHasher, hash_words
from flocklens.sources.scratch import Materializer, end_phase

# Cores are shuffled in several passes; each pass's shuffle files are freed before the next starts.
_NUM_PASSES = 3


class SeedShape(NamedTuple):
    """Seed lengths in words: exact ``core``, adjacent ``flank`` and ``shortest`` valid source."""

    core: int
    flank: int
    shortest: int

    @classmethod
    def unavoidable(cls, min_words: int, min_identity: float) -> "SeedShape":
        """Return the shape every passage of this length and identity must share with its source."""
        matches_per_edit = min_identity / max(1 - min_identity, 1e-9)
        min_matches = [
            max(min_words - n, ceil(n * matches_per_edit - 1e-6))
            for n in range(min_words + 2)
        ]
        seed_length = min(
            ceil(count / (edits // 2 + 1)) for edits, count in enumerate(min_matches)
        )
        return cls((seed_length + 1) // 2, min(seed_length // 2, 3), min(min_matches))


def gapped_matches(
    docs: DataFrame,
    shape: SeedShape,
    n_words: int,
    materializer: Materializer = end_phase,
) -> DataFrame:
    """Return anchors linking each seed's core to its first occurrence, if in an earlier document.

    ``n_words`` is the estimated corpus size; it affects bucketing but not the result.
    """
    n_buckets = bucket_count(docs, n_words // _NUM_PASSES)

    def bucket_cores(batches: Iterator[pa.RecordBatch], share: int) -> Iterator[tuple]:
        for batch in batches:
            yield from partition_cores(
                *_extract_cores(batch, shape, share), shape.core, n_buckets
            )

    pass_dfs = (
        map_slices(docs, partial(bucket_cores, share=share), BUCKETED_CORES_SCHEMA)
        for share in range(_NUM_PASSES)
    )
    return join_cores(
        pass_dfs, shape.core, partial(_holders, flank=shape.flank), materializer
    )


def hashes_to_signatures(hashes: np.ndarray) -> np.ndarray:
    """Reduce each word hash to one byte, reserving 0 for positions outside the text."""
    return np.maximum(hashes.astype(np.uint8), 1)


def _extract_cores(
    batch: pa.RecordBatch, shape: SeedShape, share: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the core records for pass number ``share`` and the upper 32 bits of their hashes."""
    words, hashes = hash_words(batch["text"])
    keys = SpanHasher(hashes).windows(shape.core)
    starts = np.flatnonzero(keys - keys // _NUM_PASSES * _NUM_PASSES == share)
    counts = np.diff(np.searchsorted(starts, words.bounds))
    n_before = starts - np.repeat(words.bounds[:-1], counts)
    n_after = np.repeat(words.bounds[1:] - shape.core, counts) - starts
    doc_ids = np.repeat(batch["doc_id"].to_numpy(), counts)
    valid = (n_after >= 0) & (n_before + n_after >= shape.shortest - shape.core)
    starts = starts[valid]
    n_before = n_before[valid]
    n_after = n_after[valid]
    doc_ids = doc_ids[valid]

    # View the four signatures before each word as one uint32. A flank stores the signature nearest
    # the core in its least significant byte.
    packed = np.ndarray(
        len(hashes) + 5, "<u4", np.pad(hashes_to_signatures(hashes), 4), strides=1
    )
    masks = (1 << 8 * np.arange(shape.flank + 2, dtype=np.uint64)) - 1
    left = packed.take(starts).byteswap() & masks.take(n_before, mode="clip")
    right = packed.take(starts + shape.core + 4) & masks.take(n_after, mode="clip")
    keys = keys.take(starts)
    return (
        make_records(CORE_DTYPE, doc_ids, n_before, keys, right << 32 | left),
        keys >> 32,
    )


def _holders(cores: np.ndarray, flank: int) -> np.ndarray:
    sides = cores["flanks"].astype(np.uint32), (cores["flanks"] >> 32).astype(np.uint32)
    return np.hstack(
        [_find_first_occurrences(cores["core"], side, flank) for side in sides]
    )


def _find_first_occurrences(
    cores: np.ndarray, flanks: np.ndarray, flank: int
) -> np.ndarray:
    """For each core and dropped flank word, return the row of the first core with the same seed."""
    low_masks = (1 << 8 * np.arange(flank + 1, dtype=np.uint32)) - 1
    gapped_flanks = np.column_stack(
        [flanks & mask | flanks >> 8 & ~mask for mask in low_masks]
    )
    first_rows = first_occurrence_rows(
        np.repeat(cores.astype(np.uint64)[:, None] << 32, flank + 1, 1) | gapped_flanks
    )
    is_complete = gapped_flanks >= 256**flank // 256
    return np.where(
        is_complete, first_rows, np.arange(len(cores), dtype=np.int32)[:, None]
    )
