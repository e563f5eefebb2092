"""Detect and remove benchmark text in training documents, using one FM-index per shard.

Each task indexes the words of its documents, one size-limited shard at a time, and searches the
index for benchmark phrases. The documents are not shuffled. The benchmark is sent to the tasks in
size-limited blocks; each block after the first requires an extra pass over the documents.
"""

from collections.abc import Iterator, Sequence
from functools import partial, reduce
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flocklens.llm.batches import annotate, normalize_text_column
from flocklens.llm.fm_index import NO_SYMBOL, FMIndex
from flocklens.llm.spans import SPANS_TYPE, merge_spans, total_length, remove_spans
from flocklens.llm.texts import Runs, Texts, byte_set, coverage_mask
from flocklens.sources.scratch import materialize

# After lowercasing, words consist of ASCII letters, digits and any non-ASCII bytes.
_WORD_BYTES = byte_set(
    b"abcdefghijklmnopqrstuvwxyz0123456789" + bytes(range(0x80, 0x100))
)
_DOCUMENT_END, _FIRST_WORD = 1, 2
_HITS_SCHEMA = (
    f"n_words long, item_ids array<string>, word_spans {SPANS_TYPE}, spans {SPANS_TYPE}"
)
_ARRAY_COLUMNS = ("item_ids", "word_spans", "spans")


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    shard_bytes: int = 1 << 20,
    block_bytes: int = 4 << 20,
) -> DataFrame:
    """Flag every word covered by a match of ``window`` consecutive words from a benchmark item.

    ``benchmark`` has ``item_id`` and ``text`` columns; items shorter than ``window`` are matched in
    full. Case (A-Z) and ASCII punctuation are ignored. Adds ``n_words``, ``n_hit``, the distinct
    ``item_ids`` sorted as strings, and the merged hits as ``word_spans`` (word offsets) and
    ``spans`` (code point offsets). Existing columns with these names are overwritten.

    Null or empty text has no words in either input, and a null item id becomes the empty string.
    Texts are indexed in full regardless of length, and hits never cross document boundaries. Rows
    are processed independently: duplicate rows, null ids and other columns pass through. Duplicate
    items count once, and an empty benchmark flags nothing.
    """

    def search_block(block: _BenchmarkPhrases) -> DataFrame:
        return annotate(
            docs, partial(_search, phrases=block), _HITS_SCHEMA, slice_bytes=shard_bytes
        )

    blocks = _blocks(benchmark, window, block_bytes)
    annotated_df = search_block(next(blocks))
    remaining_dfs = (search_block(block).filter("size(spans) > 0") for block in blocks)
    if hit_dfs := [
        materialize(df.select(_row_key(), *_ARRAY_COLUMNS)) for df in remaining_dfs
    ]:
        annotated_df = _merge_hits(annotated_df, reduce(DataFrame.union, hit_dfs))
    return annotated_df.withColumn("n_hit", total_length(F.col("word_spans")))


def remove_contamination(
    docs: DataFrame, benchmark: DataFrame, **settings: int
) -> DataFrame:
    """Remove the spans detected by ``find_contamination`` from ``text``.

    All rows and columns are preserved. Texts without hits, including nulls, are unchanged.
    """
    wrapped_df = docs.select("doc_id", "text", F.struct("*").alias("document"))
    annotated_df = find_contamination(wrapped_df, benchmark, **settings)
    cleaned = F.col("document").withField(
        "text", remove_spans(F.col("text"), F.col("spans"))
    )
    return annotated_df.select(cleaned.alias("document")).select("document.*")


def _row_key() -> Column:
    return F.struct(
        F.col("doc_id").alias("id"), F.xxhash64("text").alias("text")
    ).alias("row")


def _merge_hits(df: DataFrame, hits_df: DataFrame) -> DataFrame:
    tmp_col = f"_{uuid4().hex}"
    hits_df = hits_df.groupBy("row").agg(
        *(F.flatten(F.collect_set(c)).alias(c) for c in _ARRAY_COLUMNS)
    )
    packed_df = hits_df.select(F.struct("*").alias(tmp_col))
    df = df.join(packed_df, _row_key() == F.col(tmp_col)["row"], "left")
    item_ids, *spans = (
        F.coalesce(F.array_union(c, F.col(tmp_col)[c]), F.col(c))
        for c in _ARRAY_COLUMNS
    )
    merged = F.array_sort(item_ids), *map(merge_spans, spans)
    return df.withColumns(dict(zip(_ARRAY_COLUMNS, merged, strict=True))).drop(tmp_col)


def _dictionary_encode_words(
    column: pa.Array,
) -> tuple[Texts, Runs, pa.DictionaryArray]:
    texts = Texts.utf8(pc.ascii_lower(column))
    words = texts.runs(_WORD_BYTES.take(texts.symbols))
    return texts, words, texts.strings(words).dictionary_encode()


class _BenchmarkPhrases:
    """Distinct word n-grams of a block of items, stored as rows of ``vocabulary`` indices."""

    def __init__(self, items: Sequence[tuple[str, str]], window: int):
        _, words, encoded = _dictionary_encode_words(
            pa.array([text for _, text in items], pa.string())
        )
        self.vocabulary = encoded.dictionary
        item_indices = words.owners
        positions = np.arange(len(item_indices))
        item_ends = words.bounds[item_indices + 1]
        starts = positions[
            (positions + window <= item_ends)
            | (positions == words.bounds[item_indices])
        ]
        ngrams = np.full((len(starts), window), NO_SYMBOL, np.int32)
        for offset in range(window):
            in_bounds = starts + offset < item_ends[starts]
            ngrams[in_bounds, offset] = encoded.indices.to_numpy()[
                starts[in_bounds] + offset
            ]
        self.rows, phrase_ids = np.unique(ngrams, axis=0, return_inverse=True)
        sort_order = np.argsort(phrase_ids)
        bounds = np.searchsorted(phrase_ids[sort_order], np.arange(len(self.rows) + 1))
        self._holders = pa.LargeListArray.from_arrays(
            bounds, item_indices[starts][sort_order]
        )
        self._item_ids = [item_id for item_id, _ in items]

    def item_ids(self, phrase_ids: np.ndarray) -> list[str]:
        """Return the sorted, distinct ids of the items that contain any of the given phrases."""
        item_indices = self._holders.take(np.unique(phrase_ids)).flatten().unique()
        return sorted(
            {self._item_ids[item_idx] for item_idx in item_indices.to_pylist()}
        )


def _blocks(
    benchmark: DataFrame, window: int, block_bytes: int
) -> Iterator[_BenchmarkPhrases]:
    """Yield one or more benchmark blocks, each at most ``block_bytes`` or a single item."""
    items, block_size = [], 0
    for item in benchmark.select(
        normalize_text_column("item_id"), normalize_text_column()
    ).toLocalIterator():
        item_size = 1 + len("".join(item).encode())
        if items and block_size + item_size > block_bytes:
            yield _BenchmarkPhrases(items, window)
            items, block_size = [], 0
        items.append(tuple(item))
        block_size += item_size
    yield _BenchmarkPhrases(items, window)


def _find_occurrences(
    words: Runs, encoded: pa.DictionaryArray, phrases: _BenchmarkPhrases
) -> tuple:
    """Return the phrase, document and start word indices of a shard's matches, in text order."""
    symbols = encoded.indices.to_numpy() + _FIRST_WORD
    index = FMIndex(np.insert(symbols, words.bounds[1:], _DOCUMENT_END))
    shard_codes = (
        pc.index_in(phrases.vocabulary, encoded.dictionary)
        .fill_null(-_FIRST_WORD)
        .to_numpy()
    )
    patterns = np.append(shard_codes + _FIRST_WORD, np.int32(NO_SYMBOL))[phrases.rows]
    in_vocab_ids = np.flatnonzero(patterns.all(axis=1))
    pattern_ids, positions = index.find(patterns[in_vocab_ids])
    order = np.argsort(positions)
    doc_offsets = words.bounds + np.arange(len(words.bounds))
    doc_indices = np.searchsorted(doc_offsets, positions[order], "right") - 1
    return (
        in_vocab_ids[pattern_ids[order]],
        doc_indices,
        positions[order] - doc_offsets[doc_indices],
    )


def _search(column: pa.Array, phrases: _BenchmarkPhrases) -> tuple:
    texts, words, encoded = _dictionary_encode_words(column)
    phrase_ids, doc_indices, starts = _find_occurrences(words, encoded, phrases)
    lengths = (phrases.rows[phrase_ids] != NO_SYMBOL).sum(axis=1)
    item_ids, word_spans, spans = ([[]] * len(column) for _ in range(3))
    for doc_idx in np.unique(doc_indices):
        doc_slice = slice(*np.searchsorted(doc_indices, [doc_idx, doc_idx + 1]))
        max_lengths = np.zeros(
            words.bounds[doc_idx + 1] - words.bounds[doc_idx] + 1, np.int64
        )
        np.maximum.at(max_lengths, starts[doc_slice], lengths[doc_slice])
        hit_spans = np.flatnonzero(
            np.diff(coverage_mask(max_lengths), prepend=False)
        ).reshape(-1, 2)
        item_ids[doc_idx] = phrases.item_ids(phrase_ids[doc_slice])
        word_spans[doc_idx] = list(map(tuple, hit_spans.tolist()))
        spans[doc_idx] = texts.character_spans(words, doc_idx, hit_spans)
    return words.counts, item_ids, word_spans, spans
