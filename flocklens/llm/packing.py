"""Pack tokenised documents into training sequences using minimum bin slack.

Each document is split into full windows and one remainder. Each additional window takes the longest
remainder, then the multiset of other remainders that fills it closest to capacity, found by
subset-sum over a bitset (Gupta and Ho, 1999; Fleszar and Hindi, 2002). Remainders are buffered
in bounded pools within each task, so packing needs no shuffle.
"""

import os
from bisect import bisect_right, insort
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flocklens.llm.batches import map_slices
from flocklens.llm.texts import split_at_offsets, sizes_to_offsets
from flocklens.llm.tokens import Encoder

_PIECES_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long,"
    " ids binary"
)
_ID_BYTES = 4
_MAX_POOL_DOCUMENTS = 100_000


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str | None = None,
    capacity: int = 1024,
    eos_id: int = 0,
    max_slack: int = 8,
    pool_bytes: int = 32 << 20,
) -> DataFrame:
    """Tokenise each document, append ``eos_id`` and assign every token to exactly one sequence.

    Returns one row per piece: ``doc_id``, ``start`` and ``length`` within the document's
    ``doc_tokens`` tokens, ``sequence_id``, ``offset`` in that sequence (contiguous from 0) and the
    ``ids`` as little-endian unsigned 32-bit integers. If no multiset of remainders comes within
    ``max_slack`` of ``capacity``, another remainder is split to fill the gap. Only the last
    sequence of each pool (about ``pool_bytes`` of text) can therefore exceed that much padding.

    ``tokenizer_file`` defaults to ``byte_bpe_50k.json`` in ``TOKENIZER_DIR``. Null or empty text
    encodes to a single ``eos_id``, and long texts are never truncated. Each row is treated as a
    document, even with a null or duplicate id. Other columns are ignored, and empty input gives
    empty output. Ties between equal-length remainders are broken deterministically, so the same
    input partitions produce the same sequences.
    """
    if capacity < 1 or max_slack < 0:
        raise ValueError("capacity must be positive and max_slack must not be negative")
    path = tokenizer_file or Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer_json = Path(path).read_text(encoding="utf-8")

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        encoder, n_sequences = None, 0
        for pool in _iter_batch_pools(batches, pool_bytes):
            encoder = encoder or Encoder(tokenizer_json)
            encoded = encoder.encode([batch["text"] for batch in pool])
            sizes = np.concatenate([texts.lengths for texts in encoded]) + 1
            pieces = np.array(sorted(plan_windows(sizes.tolist(), capacity, max_slack)))
            base_sequence_id = (pool[0]["partition"][0].as_py() << 32) + n_sequences
            n_sequences += int(pieces[:, 3].max()) + 1
            doc_offsets = sizes_to_offsets([len(batch) for batch in pool])
            by_batch = np.split(
                pieces, np.searchsorted(pieces[:, 0], doc_offsets[1:-1])
            )
            for batch, texts, doc_offset, batch_pieces in zip(
                pool, encoded, doc_offsets, by_batch, strict=False
            ):
                doc, start, length, window, offset = batch_pieces.T
                ids = np.insert(texts.ids(), np.cumsum(texts.lengths), eos_id).astype(
                    "<u4"
                )
                ids = split_at_offsets(
                    ids.view(np.uint8), sizes_to_offsets(length) * _ID_BYTES
                )
                doc_id = batch["doc_id"].take(doc - doc_offset)
                yield doc_id, start, length, sizes[
                    doc
                ], base_sequence_id + window, offset, ids

    partition = F.spark_partition_id().alias("partition")
    return map_slices(
        docs.select(F.col("doc_id").cast("long"), "text", partition),
        pack_partition,
        _PIECES_SCHEMA,
    )


def assemble_sequences(
    pieces: DataFrame, capacity: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Aggregate pieces into ``sequence_id``, ``n_tokens``, piece ``offsets`` and padded ``ids``.

    A sequence is padded to ``capacity``, unless its length is a power of two.
    """
    sorted_pieces = F.array_sort(F.collect_list(F.struct("offset", "ids"))).alias(
        "pieces"
    )
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_pieces
    )
    ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, piece: F.concat(acc, piece))
    padded_length = F.when(F.bit_count("n_tokens") == 1, F.col("n_tokens")).otherwise(
        capacity
    )
    padding = F.lit(pad_id.to_bytes(_ID_BYTES, "little"))
    return sequences.select(
        "sequence_id",
        "n_tokens",
        F.col("pieces.offset").alias("offsets"),
        F.rpad(ids, (padded_length * _ID_BYTES).cast("int"), padding).alias("ids"),
    )


def _iter_batch_pools(
    batches: Iterable[pa.RecordBatch], pool_bytes: int
) -> Iterator[list[pa.RecordBatch]]:
    pool, n_bytes, n_docs = [], 0, 0
    for batch in batches:
        pool.append(batch)
        n_bytes = n_bytes + batch["text"].nbytes
        n_docs = n_docs + len(batch)
        if n_bytes >= pool_bytes or n_docs >= _MAX_POOL_DOCUMENTS:
            yield pool
            pool.clear()
            n_bytes = n_docs = 0
    if pool:
        yield pool


def solve_subset_sum(length_counts: Iterable[tuple[int, int]], target: int) -> Counter:
    """Return the item count per length whose total is closest to ``target`` without exceeding it.

    Bit ``s`` of ``reachable`` is set if some subset sums to ``s``. Equal-length items are added in
    groups of 1, 2, 4 and so on (binary splitting), and the search stops early on an exact fit.
    """
    mask = (2 << target) - 1
    reachable, steps = 1, []
    for length, count in length_counts:
        if reachable >> target:
            break
        count = min(count, target // length)
        group_size = 1
        while count:
            steps.append((length, group_size, reachable))
            reachable |= (reachable << length * group_size) & mask
            count -= group_size
            group_size = min(2 * group_size, count)

    selected = Counter()
    total = reachable.bit_length() - 1
    for length, group_size, prev_reachable in reversed(steps):
        if not (prev_reachable >> total) & 1:
            selected[length] += group_size
            total -= length * group_size
    return selected


class _PendingPieces:
    """Pieces not yet assigned to a window, stored as (document, start) and indexed by length."""

    def __init__(self) -> None:
        self.lengths: list[int] = []
        self._pieces: dict[int, list[tuple[int, int]]] = {}

    def add(self, length: int, doc: int, start: int) -> None:
        if length not in self._pieces:
            insort(self.lengths, length)
        self._pieces.setdefault(length, []).append((doc, start))

    def take(self, length: int) -> tuple[int, int]:
        piece = self._pieces[length].pop()
        if not self._pieces[length]:
            del (
                self._pieces[length],
                self.lengths[bisect_right(self.lengths, length) - 1],
            )
        return piece

    def stock(self, max_length: int) -> Iterator[tuple[int, int]]:
        """Yield (length, count), longest first to save short pieces for hard-to-fill windows."""
        candidates = self.lengths[: bisect_right(self.lengths, max_length)]
        return ((length, len(self._pieces[length])) for length in reversed(candidates))


def plan_windows(
    sizes: Sequence[int], capacity: int, max_slack: int
) -> Iterator[tuple]:
    """Yield (document, start, length, window, offset) for documents of the given sizes."""
    pending, window = _PendingPieces(), 0
    for doc, size in enumerate(sizes):
        remainder = size % capacity
        for start in range(0, size - remainder, capacity):
            yield doc, start, capacity, window, 0
            window += 1
        if remainder:
            pending.add(remainder, doc, size - remainder)

    while pending.lengths:
        filled = pending.lengths[-1]
        yield *pending.take(filled), filled, window, 0
        available = capacity - filled
        for length in solve_subset_sum(pending.stock(available), available).elements():
            yield *pending.take(length), length, window, filled
            filled += length
        if (slack := capacity - filled) > max_slack and pending.lengths:
            length = pending.lengths[0]
            doc, start = pending.take(length)
            yield doc, start, slack, window, filled
            pending.add(length - slack, doc, start + slack)
        window += 1
