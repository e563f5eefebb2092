"""Near-duplicate detection using SimHash (Charikar, 2002) and vantage-point tree search."""

from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flocklens.llm.batches import annotate
from flocklens.llm.texts import Texts, sizes_to_offsets
from flocklens.llm.vantage_tree import hamming_links
from flocklens.operators.graph import find_connected_components
from flocklens.operators.skew import balanced_join
from flocklens.sources.scratch import materialize

_SEED = 42


def with_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Add a SimHash ``fingerprint``: the bitwise majority vote of the shingles' XXH64 hashes.

    Words are split on ASCII whitespace, with A-Z lowercased. A text shorter than ``shingle_words``
    forms a single shingle. Ties give a zero bit, so null and empty texts have fingerprint zero.
    """
    return annotate(
        docs, partial(_compute_fingerprints, width=shingle_words), "fingerprint long"
    )


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    **search_options: int,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for every row of ``docs``.

    Fingerprints within Hamming distance ``max_distance`` are linked, and ``component_id`` is the
    smallest id in the connected component. Fingerprints are deduplicated before the search.
    ``search_options`` are passed to ``hamming_links``.

    Texts without words are grouped like any others, and texts are never truncated. Duplicate rows
    are preserved. ``component_id`` is null only if every id in the group is null. Other columns
    are ignored, and empty input gives empty output.
    """
    fingerprints = with_fingerprints(docs.select("doc_id", "text"), shingle_words)
    fingerprints = materialize(fingerprints.drop("text"))
    representatives = _group_representatives(
        fingerprints.toDF("rank", "fingerprint"), max_distance, search_options
    )
    return balanced_join(fingerprints, representatives, "fingerprint").selectExpr(
        "doc_id", "fingerprint", "rank AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    **search_options: int,
) -> DataFrame:
    """Keep one row, with all its columns, per group of ``near_duplicate_groups``.

    The row with the smallest id is kept. Ties between equal or null ids are broken by text hash.
    """
    rank = F.struct(
        F.col("doc_id").isNull().alias("last"),
        "doc_id",
        F.xxhash64("text").alias("text"),
    ).alias("rank")
    fingerprints = with_fingerprints(docs.select(rank, "text"), shingle_words).drop(
        "text"
    )
    fingerprints = materialize(
        fingerprints.groupBy("rank", "fingerprint").agg(F.count("*").alias("copies"))
    )
    representatives = (
        _group_representatives(fingerprints, max_distance, search_options)
        .select("rank")
        .distinct()
    )
    representatives = materialize(
        fingerprints.drop("fingerprint").join(representatives, "rank")
    )

    ranked_docs = docs.select(rank, F.struct("*").alias("row"))
    deduped = ranked_docs.join(
        representatives.filter("copies = 1"), "rank", "left_semi"
    )
    if not (duplicated := representatives.filter("copies > 1")).isEmpty():
        deduped = deduped.union(
            ranked_docs.dropDuplicates(["rank"]).join(duplicated, "rank", "left_semi")
        )
    return deduped.select("row.*")


def _group_representatives(
    fingerprints: DataFrame, max_distance: int, search_options: dict
) -> DataFrame:
    """Map each distinct ``fingerprint`` to the lowest ``rank`` in its connected component."""
    vertices = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min("rank").alias("rank"))
    )
    components = find_connected_components(
        hamming_links(vertices, max_distance, **search_options)
    )
    linked = materialize(
        vertices.join(components.toDF("fingerprint", "component"), "fingerprint")
    )
    min_ranks = linked.groupBy("component").agg(F.min("rank").alias("rank"))
    linked_ranks = balanced_join(linked.drop("rank"), min_ranks, "component").drop(
        "component"
    )
    return vertices.join(linked, "fingerprint", "left_anti").unionByName(linked_ranks)


def _compute_fingerprints(column: pa.Array, width: int) -> tuple:
    texts = Texts.utf8(pc.ascii_lower(column))
    words = texts.words()
    all_words = pa.ListArray.from_arrays([0, len(words.starts)], texts.strings(words))
    joined_words = pc.binary_join(all_words, b" ")[0].as_py()
    word_starts = sizes_to_offsets(words.ends - words.starts + 1)

    text_indices = words.owners
    word_indices = np.arange(len(words.starts))
    ends = np.minimum(word_indices + width, words.bounds[text_indices + 1])
    shingle_starts = np.flatnonzero(
        (ends - word_indices == width) | (word_indices == words.bounds[text_indices])
    )
    spans = map(
        slice,
        word_starts[shingle_starts].tolist(),
        (word_starts[ends[shingle_starts]] - 1).tolist(),
    )
    digests = map(
        xxhash.xxh64_intdigest, map(joined_words.__getitem__, spans), repeat(_SEED)
    )
    hashes = np.fromiter(digests, np.uint64, len(shingle_starts))

    nonempty_rows, starts, n_shingles = np.unique(
        text_indices[shingle_starts], return_index=True, return_counts=True
    )
    fingerprints = np.zeros(len(column), np.uint64)
    for bit in np.arange(64, dtype=np.uint64):
        votes = np.add.reduceat((hashes >> bit) & np.uint64(1), starts)
        fingerprints[nonempty_rows] |= (2 * votes > n_shingles).astype(np.uint64) << bit
    return (fingerprints.view(np.int64),)
