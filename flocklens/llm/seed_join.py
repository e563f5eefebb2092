"""Join seeds to their first occurrence in the corpus.

There is roughly one seed per word, so seeds are shuffled as packed arrays rather than rows. Each is
a ``CORE_DTYPE`` record, bucketed by a further 32 bits of the hash that produces its ``core`` key.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from flocklens.llm.anchors import (
    ANCHOR_DTYPE,
    ANCHORS_PER_ROW,
    anchors_to_batch,
    group_start_mask,
    pack_records,
    make_records,
    unpack_records,
)
from flocklens.llm.texts import mix64, sort_order
from flocklens.sources.scratch import Materializer

SEED_DTYPE = np.dtype([("position", "<i4"), ("hash", "<u8")])
CORE_DTYPE = np.dtype(
    [("doc_id", "<i8"), ("position", "<i4"), ("core", "<u4"), ("flanks", "<u8")]
)
BUCKETED_CORES_SCHEMA = "bucket long, cores binary, echoes binary"
_CORES_PER_BUCKET = 1 << 18
_PLACE = ["doc_id", "position"]
_SOURCE = ["source_id", "source_position"]

# Maps sorted cores to one row per core, holding the index of the first core with each of its seeds.
SourceFinder = Callable[[np.ndarray], np.ndarray]


def exact_matches(
    texts: DataFrame, seed_words: int, n_seeds: int, materialize: Materializer
) -> DataFrame:
    """Match each document's packed ``seeds`` of ``seed_words`` words by hash and return anchors.

    ``n_seeds`` is the estimated seed count. It affects bucketing but not the result.
    """
    n_buckets = bucket_count(texts, n_seeds)

    def partition_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seeds = unpack_records(batch["seeds"], SEED_DTYPE)
            doc_ids = _repeat_per_record(batch["doc_id"], batch["seeds"], SEED_DTYPE)
            hashes = seeds["hash"].copy()
            cores = make_records(CORE_DTYPE, doc_ids, seeds["position"], hashes, hashes)
            for columns in partition_cores(cores, hashes >> 32, seed_words, n_buckets):
                yield pa.record_batch(list(columns), ["bucket", "cores", "echoes"])

    bucketed = texts.select("doc_id", "seeds").mapInArrow(
        partition_seeds, BUCKETED_CORES_SCHEMA
    )
    return join_cores(
        [bucketed],
        seed_words,
        lambda cores: first_occurrence_rows(cores["flanks"][:, None]),
        materialize,
    )


def bucket_count(df: DataFrame, n_cores: int) -> int:
    """Return a bucket count that keeps buckets small, with at least one per shuffle partition."""
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(n_cores // _CORES_PER_BUCKET + 1, n_partitions)


def partition_cores(
    cores: np.ndarray, bucket_hashes: np.ndarray, seed_words: int, n_buckets: int
) -> Iterator[tuple]:
    """Pack cores by bucket and yield the ``BUCKETED_CORES_SCHEMA`` columns, or nothing if empty.

    To avoid skew from common phrases, only the first and last records with the same core and flanks
    go to their hash bucket. The duplicates in between (``echoes``) are distributed evenly and
    inherit the last record's matches. Positions in the packed cores are shifted left by one bit,
    with the low bit set if the core represents such duplicates.
    """
    if not len(cores):
        return
    sort_keys = bucket_hashes << 32 | mix64(cores["flanks"]) >> 32
    order = sort_order(sort_keys, cores["doc_id"], cores["position"])
    cores = cores.take(order)
    bucket_hashes = bucket_hashes.take(order)
    is_boundary = (
        np.diff(bucket_hashes) | np.diff(cores["core"]) | np.diff(cores["flanks"])
    ) != 0
    is_first = np.append(True, is_boundary)
    is_last = np.append(is_boundary, True)
    duplicate_indices = np.flatnonzero(~is_first & ~is_last)
    last_indices = np.flatnonzero(is_last)
    representatives = last_indices[np.searchsorted(last_indices, duplicate_indices)]
    duplicates = _build_anchors(
        cores.take(duplicate_indices), cores.take(representatives), seed_words
    )
    cores["position"] <<= 1
    cores["position"][representatives] |= 1

    endpoints = np.flatnonzero(is_first | is_last)
    bucket_ids = (bucket_hashes.take(endpoints) * n_buckets >> 32).view(np.int64)
    starts = np.flatnonzero(np.diff(bucket_ids, prepend=-1))
    duplicate_starts = np.arange(len(starts)) * len(duplicates) // len(starts)
    yield bucket_ids[starts], pack_records(cores.take(endpoints), starts), pack_records(
        duplicates, duplicate_starts
    )


def join_cores(
    chunks: Iterable[DataFrame],
    seed_words: int,
    find_sources: SourceFinder,
    materialize: Materializer,
) -> DataFrame:
    """Return anchors from bucketed cores to their sources in earlier documents, chunk by chunk."""
    schema = (
        "doc_id long, position int, source_id long, source_position int, anchors binary"
    )

    def match(bucket: pa.Table) -> pa.Table:
        return _match_bucket(bucket, seed_words, find_sources)

    chunk_results = (
        materialize(chunk.groupBy("bucket").applyInArrow(match, schema))
        for chunk in chunks
    )
    results = reduce(DataFrame.union, chunk_results)
    representative_matches = results.filter("source_id IS NOT NULL").drop("anchors")
    duplicates = results.filter("doc_id IS NOT NULL AND source_id IS NULL").drop(
        *_SOURCE
    )
    propagated = duplicates.join(representative_matches, _PLACE).mapInArrow(
        _propagate_matches_to_duplicates, "anchors binary"
    )
    return (
        results.filter("doc_id IS NULL")
        .select("anchors")
        .union(materialize(propagated))
    )


def first_occurrence_rows(values: np.ndarray) -> np.ndarray:
    """For each matrix entry, return the index of the first row containing that value."""
    codes = pa.array(values.ravel()).dictionary_encode().indices.to_numpy()
    first_indices = np.flatnonzero(
        np.diff(np.maximum.accumulate(codes), prepend=np.int32(-1)) > 0
    )
    return (
        (first_indices // values.shape[1])
        .astype(np.int32)
        .take(codes)
        .reshape(values.shape)
    )


def _build_anchors(
    targets: np.ndarray, sources: np.ndarray, seed_words: int
) -> np.ndarray:
    doc_ids = targets["doc_id"], sources["doc_id"]
    return make_records(
        ANCHOR_DTYPE, *doc_ids, sources["position"], seed_words, targets["position"]
    )


def _repeat_per_record(
    values: pa.Array, packed: pa.Array, dtype: np.dtype
) -> np.ndarray:
    """Repeat each row's value once per packed record in that row."""
    return np.repeat(
        values.to_numpy(), pc.binary_length(packed).to_numpy() // dtype.itemsize
    )


def _match_bucket(
    bucket: pa.Table, seed_words: int, find_sources: SourceFinder
) -> pa.Table:
    """Match the cores in one bucket and return three row types, with unused columns set to null.

    The types are matches of cores that represent duplicates, packed duplicates keyed by their
    representative's ``doc_id`` and ``position``, and all matches as packed anchors.
    """
    cores = unpack_records(bucket["cores"], CORE_DTYPE)
    duplicates = unpack_records(bucket["echoes"])
    sorted_keys = np.sort(cores["core"].astype(np.int64) << 32 | np.arange(len(cores)))
    is_repeat = np.diff(sorted_keys >> 32) == 0
    cores = cores.take(
        sorted_keys[np.append(is_repeat, False) | np.append(False, is_repeat)]
        & 0xFFFFFFFF
    )
    cores = cores.take(sort_order(cores["core"], cores["doc_id"], cores["position"]))

    source_indices = np.sort(find_sources(cores))
    doc_ids = cores["doc_id"].copy()
    is_match = doc_ids.take(source_indices) < doc_ids[:, None]
    is_match[:, 1:] &= source_indices[:, 1:] > source_indices[:, :-1]
    hits = np.flatnonzero(is_match)
    targets = cores.take(hits // source_indices.shape[1])
    sources = cores.take(source_indices.take(hits))
    matches = _build_anchors(targets, sources, seed_words)
    matches["position"] >>= 1
    matches["source_position"] >>= 1
    representative_matches = matches[targets["position"] & 1 == 1]

    is_row_start = np.arange(len(duplicates)) % ANCHORS_PER_ROW == 0
    starts = np.flatnonzero(group_start_mask(duplicates, *_SOURCE) | is_row_start)
    join_keys = [duplicates[name][starts] for name in _SOURCE]
    tables = [
        pa.table(
            {name: representative_matches[name].copy() for name in _PLACE + _SOURCE}
        ),
        pa.table([*join_keys, pack_records(duplicates, starts)], [*_PLACE, "anchors"]),
        pa.Table.from_batches([anchors_to_batch(matches)]),
    ]
    return pa.concat_tables(tables, promote_options="default").combine_chunks()


def _propagate_matches_to_duplicates(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Assign each row's duplicates the source matched by their representative core."""
    for batch in batches:
        duplicates = unpack_records(batch["anchors"]).copy()
        for name in _SOURCE:
            duplicates[name] = _repeat_per_record(
                batch[name], batch["anchors"], ANCHOR_DTYPE
            )
        yield anchors_to_batch(
            duplicates.compress(duplicates["doc_id"] > duplicates["source_id"])
        )
