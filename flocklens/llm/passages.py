"""Remove exact and near-duplicate passages of earlier documents using collinear chaining.

1. Seeds are the minimizers of each text's word k-mers plus, at every word, short seeds that survive
   in any fuzzy passage (see ``gapped_seeds``). Each is joined to its first occurrence in the
   corpus, so the match count is linear rather than quadratic in the number of copies.
2. Matches are chained for each (document, source) pair (see ``pair_chains``).
   Short chains that cannot be part of a passage skip alignment (see ``screening``).
3. Source excerpts around the chains are extracted once per distinct range.
4. Each document is aligned with its excerpts; long, high-identity alignments become passages.
5. These steps can miss a duplicate if all its seeds occur even earlier in other contexts.
   The few windows that have no first-occurrence seed and are not known copies are joined on their
   full hash; windows already marked for removal serve only as sources.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import batched, compress, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flocklens.llm.anchors import pack_records, make_records
from flocklens.llm.batches import annotate, map_slices, normalize_text_column
from flocklens.llm.chaining import Aligner, Match
from flocklens.llm.gapped_seeds import SeedShape, gapped_matches, hashes_to_signatures
from flocklens.llm.pair_chains import chain_matches
from flocklens.llm.screening import screen_chains
from flocklens.llm.seed_join import SEED_DTYPE, exact_matches
from flocklens.llm.spans import SPANS_TYPE, remove_spans
from flocklens.llm.texts import (
    Runs,
    SpanHasher,
    Texts,
    coverage_mask,
    split_at_offsets,
    hash_words,
    sizes_to_offsets,
    word_positions,
)
from flocklens.operators.skew import balanced_join
from flocklens.sources.scratch import materialize_bucketed, end_phase, passing_tables

_BYTES_PER_WORD = 6
_REQUEST = ["source_id", "low", "high"]
_TEXT = ["doc_id", "text_key"]
_PASSAGES = (
    "array<struct<word:int,n_words:int,source_id:long,source_word:int,identity:double>>"
)


@dataclass(frozen=True)
class PassageSettings:
    """Settings for passage deduplication. Lengths are in words.

    ``reach`` is how far an alignment extends beyond a chain's outermost seeds. ``seed_words`` and
    ``seed_window`` configure the minimizers. Gapped seeds are derived from ``min_words`` and
    ``min_identity``.
    """

    min_words: int = 50
    min_identity: float = 0.8
    seed_words: int = 8
    seed_window: int = 16
    reach: int = 100

    def __post_init__(self) -> None:
        if not self.seed_span <= self.min_words <= self.reach:
            raise ValueError(
                "min_words must hold a whole seed window and must not exceed reach"
            )

    @property
    def seed_span(self) -> int:
        """Minimum exact match length that guarantees a shared seed."""
        return self.seed_words + self.seed_window - 1

    @property
    def min_shared_words(self) -> int:
        """Minimum number of unedited words in a passage."""
        return int(self.min_words * self.min_identity)

    @property
    def min_shared_pairs(self) -> int:
        """Minimum number of intact word bigrams in a passage; each edit breaks two."""
        max_edits = (
            2 * self.min_words * (1 - self.min_identity) / (1 + self.min_identity)
        )
        return int(self.min_words - 1 - 2 * max_edits)


def remove_repeated_passages(
    docs: DataFrame, settings: PassageSettings | None = None
) -> DataFrame:
    """Remove passages that also occur in a document with a smaller ``doc_id``.

    A passage has at least ``min_words`` words, with at least a ``min_identity`` fraction unedited.
    Words are split on ASCII whitespace and compared case-insensitively (A-Z). Returns ``doc_id``,
    the new ``text``, the original ``n_words``, ``n_removed``, the removed ``spans`` in code points
    and the ``passages``, each with its start word, length, source, source start word and identity.

    Exact duplicates are found regardless of where their parts occurred before. A fuzzy duplicate
    starts and ends with an unedited word; a single such word beyond several edits does not extend
    an exact run. It shares a seed with its source wherever the edits fall (by default seven words
    with at most one edit), and is only detected if a shared seed first occurs in that source.

    Texts without passages, including null and empty ones, are unchanged. Long texts are processed
    in full, and a complete duplicate becomes empty. Rows with the same id are all returned and are
    not compared with each other; rows with a null id pass through unchanged. Other columns are
    ignored, and empty input gives empty output.
    """
    settings = settings or PassageSettings()
    docs = docs.select(
        F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("text_key")
    )
    keyed_docs = docs.filter("doc_id IS NOT NULL")
    screened = _screened_chains(keyed_docs.drop("text_key"), settings)
    # Bucket by id so three joins share one shuffle. Do it after the seed tables have freed disk.
    keyed_docs = materialize_bucketed(keyed_docs, "doc_id")
    work = materialize_bucketed(
        _chains_with_excerpts(keyed_docs.drop("text_key"), settings, screened), "doc_id"
    )
    aligned = annotate(
        keyed_docs.join(work, "doc_id", "left"),
        partial(_align_passages, settings=settings),
        f"passages {_PASSAGES}, windows array<struct<position:int,seed:long,is_open:boolean>>",
        [normalize_text_column(), F.col("work")],
    )
    aligned = end_phase(
        aligned.drop("text", "work").filter("size(passages) + size(windows) > 0")
    )

    window_matches = _match_seeds(aligned.select(*_TEXT, F.inline("windows")))
    exact = window_matches.filter("is_open").select(
        *_TEXT,
        "position",
        F.lit(settings.min_words),
        "source_id",
        "source_position",
        F.lit(1.0),
    )
    passages = aligned.select(*_TEXT, F.inline("passages")).union(exact)
    sorted_passages = F.array_sort(
        F.collect_set(F.struct(*passages.drop(*_TEXT).columns))
    )
    with_passages = _join_results(
        keyed_docs, passages.groupBy(*_TEXT).agg(sorted_passages.alias("found"))
    )
    with_spans = annotate(
        with_passages.unionByName(
            docs.filter("doc_id IS NULL"), allowMissingColumns=True
        ),
        _compute_removals,
        f"n_words long, n_removed long, spans {SPANS_TYPE}, passages {_PASSAGES}",
        [normalize_text_column(), F.col("found")],
    ).drop("text_key", "found")
    return with_spans.withColumn("text", remove_spans(F.col("text"), F.col("spans")))


def _join_results(docs: DataFrame, found: DataFrame) -> DataFrame:
    """Attach ``found`` passages to each text, joining only on id to avoid reshuffling the texts."""
    by_text = F.map_from_entries(F.collect_list(F.struct("text_key", "found"))).alias(
        "found"
    )
    joined = docs.join(
        end_phase(found.groupBy("doc_id").agg(by_text)), "doc_id", "left"
    )
    return joined.withColumn("found", F.try_element_at("found", "text_key"))


def _match_seeds(seeds: DataFrame) -> DataFrame:
    """Join each ``seed`` that also occurs in an earlier document to its first occurrence."""
    first_occurrences = seeds.groupBy("seed").agg(
        F.min(F.struct("doc_id", "position")).alias("first"),
        F.max("doc_id").alias("last"),
    )
    first_occurrences = first_occurrences.filter("last > first.doc_id").selectExpr(
        "seed", "first.doc_id AS source_id", "first.position AS source_position"
    )
    return balanced_join(seeds, end_phase(first_occurrences), "seed").filter(
        "doc_id > source_id"
    )


def _screened_chains(docs: DataFrame, settings: PassageSettings) -> DataFrame:
    """Return chains flagged ``may_align``, plus those that only mark a minimizer as seen before.

    Each per-word intermediate table is dropped as soon as the next step has been written.
    """
    n_bytes = docs.select(F.sum(F.octet_length("text"))).first()[0] or 0
    shape = SeedShape.unavoidable(settings.min_words, settings.min_identity)
    n_words = n_bytes // _BYTES_PER_WORD
    n_seeds = 2 * n_words // (settings.seed_window + 1)
    schema = "seeds binary, letters binary"
    with passing_tables() as screening_scope:
        with passing_tables() as chaining_scope:
            gapped = gapped_matches(docs, shape, n_words, chaining_scope)
            texts = annotate(
                docs, partial(_compute_seeds_and_signatures, settings=settings), schema
            )
            texts = screening_scope(texts.drop("text"))
            exact = exact_matches(texts, settings.seed_words, n_seeds, chaining_scope)
            chained = screening_scope(
                chain_matches(exact.union(gapped), settings.reach)
            )

        is_short = F.col("span") < settings.min_words
        has_kmer_match = f"exists(flatten(chains), run -> run[1] - run[0] >= {settings.seed_words:d})"
        limits = settings.min_words, settings.min_identity, settings.reach, n_bytes // 2
        shards = screen_chains(chained.filter(is_short), texts.drop("seeds"), *limits)
        filtered = [
            screening_scope(shard.filter(f"may_align OR {has_kmer_match}"))
            for shard in shards
        ]
        # Deduplicate, since rows with the same id each produce a screening result.
        short_chains = reduce(DataFrame.union, filtered).distinct()
        return end_phase(
            short_chains.union(
                chained.filter(~is_short).withColumn("may_align", F.lit(True))
            )
        )


def _chains_with_excerpts(
    docs: DataFrame, settings: PassageSettings, screened: DataFrame | None = None
) -> DataFrame:
    """Collect each document's chains and source excerpts (starting at ``low``) into ``work``.

    Chains that cannot be part of a passage get an empty excerpt. Pass ``screened`` to reuse a
    precomputed ``_screened_chains`` result.
    """
    if screened is None:
        screened = _screened_chains(docs, settings)
    screened = screened.select("doc_id", *_REQUEST, "chains", "may_align")
    candidates = screened.filter("may_align")
    ranges = candidates.groupBy("source_id").agg(
        F.collect_set(F.array("low", "high")).alias("ranges")
    )
    sources = docs.toDF("source_id", "text").join(ranges, "source_id")
    excerpts = map_slices(
        sources, _extract_excerpts, "source_id long, low int, high int, words binary"
    )
    unalignable = screened.filter("NOT may_align").withColumn("words", F.lit(b""))
    work = balanced_join(candidates, end_phase(excerpts), _REQUEST).unionByName(
        unalignable
    )
    item = F.struct("source_id", "low", "words", "chains")
    return work.groupBy("doc_id").agg(F.collect_list(item).alias("work"))


def _minimizers(hasher: SpanHasher, count: int, settings: PassageSettings) -> tuple:
    """Return the k-mer hash at each word and the minimizer index of the window starting there."""
    kmers = hasher.windows(settings.seed_words)
    kmers = np.pad(kmers, (0, count - len(kmers)))
    return kmers, _sliding_argmin(kmers, settings.seed_window)


def _compute_seeds_and_signatures(column: pa.Array, settings: PassageSettings) -> tuple:
    words, hashes = hash_words(column)
    _, positions, remaining = word_positions(words)
    kmers, seed_indices = _minimizers(SpanHasher(hashes), len(hashes), settings)
    seed_indices = _deduplicate_sorted(seed_indices[remaining >= settings.seed_span])
    # In a run of repeated words every position has the same seed, so keep one per window.
    is_new = (
        np.diff(
            seed_indices - positions[seed_indices] % settings.seed_window, prepend=-1
        )
        > 0
    )
    is_new[1:] |= np.diff(kmers[seed_indices]) != 0
    seed_indices = seed_indices[is_new]
    seeds = make_records(SEED_DTYPE, positions[seed_indices], kmers[seed_indices])
    starts = np.searchsorted(seed_indices, words.bounds[:-1])
    return pack_records(seeds, starts), split_at_offsets(
        hashes_to_signatures(hashes), words.bounds
    )


def _deduplicate_sorted(sorted_values: np.ndarray) -> np.ndarray:
    return sorted_values[np.diff(sorted_values, prepend=-1) > 0]


def _sliding_argmin(values: np.ndarray, window: int) -> np.ndarray:
    """Return the index of the first minimum in the ``window`` values starting at each position."""
    keys = (values >> np.uint64(33) << np.uint64(32)).view(np.int64)
    width = 1
    keys |= np.arange(len(keys))
    while step := min(width, window - width):
        keys[:-step] = np.minimum(keys[:-step], keys[step:])
        width += step
    return keys & 0xFFFFFFFF


def _extract_excerpts(parts: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in parts:
        words, hashes = hash_words(batch["text"])
        texts = np.split(hashes.astype("<u4"), words.bounds[1:-1])
        requests = zip(
            batch["source_id"].to_pylist(),
            batch["ranges"].to_pylist(),
            texts,
            strict=True,
        )
        rows = [
            (source_id, low, high, source_hashes[low:high].tobytes())
            for source_id, ranges, source_hashes in requests
            for low, high in ranges
        ]
        yield tuple(zip(*rows, strict=True))


class _Excerpt(NamedTuple):
    """A source's hashed ``words`` starting at ``low``, and the chains within that range."""

    source_id: int
    low: int
    words: bytes
    chains: list[list[list[int]]]


def _align_passages(
    column: pa.Array, work: pa.Array, settings: PassageSettings
) -> tuple:
    words, hashes = hash_words(column)
    passages = [[]] * len(column)
    hashes32 = hashes.astype("<u4")
    is_removed, is_copy = np.zeros((2, len(hashes)), bool)
    for doc, excerpts in _non_empty_excerpts(work).items():
        doc_slice = slice(*words.bounds[doc : doc + 2])
        removal_mask = bytearray(doc_slice.stop - doc_slice.start)
        # Periodic text produces a passage per repetition, so emit only their union.
        passages[doc] = _merge_overlapping_passages(
            sorted(
                _find_passages(hashes32[doc_slice], excerpts, removal_mask, settings)
            )
        )
        is_removed[doc_slice] = np.frombuffer(removal_mask, bool)
        for start, end in _find_long_exact_matches(
            hashes32[doc_slice], excerpts, settings.min_words
        ):
            is_copy[doc_slice][start : end - settings.min_words + 1] = True
    is_matched = _matched_kmer_mask(words, work, settings.seed_words)
    return passages, _candidate_windows(
        words, hashes, is_removed, is_matched, is_copy, settings
    )


def _non_empty_excerpts(work: pa.Array) -> dict[int, list[_Excerpt]]:
    """Return the non-empty excerpts, grouped by document index within the batch."""
    items, by_doc = work.flatten(), defaultdict(list)
    has_words = pc.binary_length(items.field("words")).to_numpy() > 0
    *fields, chains = items.filter(has_words).flatten()
    nested = list(batched(chains.flatten().flatten().flatten().to_numpy().tolist(), 3))
    for lists in chains.flatten(), chains:
        nested = [
            nested[a:b]
            for a, b in pairwise(sizes_to_offsets(_list_lengths(lists)).tolist())
        ]
    doc_indices = np.repeat(np.arange(len(work)), _list_lengths(work))[
        has_words
    ].tolist()
    for doc, *excerpt in zip(
        doc_indices, *(f.to_pylist() for f in fields), nested, strict=True
    ):
        by_doc[doc].append(_Excerpt(*excerpt))
    return by_doc


def _list_lengths(lists: pa.Array) -> np.ndarray:
    return lists.value_lengths().fill_null(0).to_numpy()


def _matched_kmer_mask(words: Runs, work: pa.Array, seed_words: int) -> np.ndarray:
    """Return a mask of the word positions whose k-mer lies within a run of any chain."""
    chains = work.flatten().field("chains")
    doc_indices = np.arange(len(work))
    for lists in work, chains, chains.flatten():
        doc_indices = np.repeat(doc_indices, _list_lengths(lists))
    starts, ends, _ = chains.flatten().flatten().flatten().to_numpy().reshape(-1, 3).T
    # Rows with the same id share chains, which may extend past the end of a row's text.
    sizes = np.minimum(ends - seed_words + 1, words.counts[doc_indices]) - starts
    span_lengths = np.zeros(len(words.starts), np.int64)
    np.maximum.at(
        span_lengths, (words.bounds[doc_indices] + starts)[sizes > 0], sizes[sizes > 0]
    )
    return coverage_mask(span_lengths)


def _find_long_exact_matches(
    words: np.ndarray, excerpts: list[_Excerpt], min_words: int
) -> Iterator[tuple]:
    """Yield (start, end) for each run of at least ``min_words`` that matches its source exactly."""
    for excerpt in excerpts:
        source = np.frombuffer(excerpt.words, "<u4")
        for x, end, y in (run for chain in excerpt.chains for run in chain):
            if (
                end - x >= min_words
                and words[x:end].tobytes() == source[y : y + end - x].tobytes()
            ):
                yield x, end


def _find_passages(
    hashes: np.ndarray,
    excerpts: list[_Excerpt],
    removal_mask: bytearray,
    settings: PassageSettings,
) -> Iterator[tuple]:
    """Yield passages covering unmarked words, and set their range in ``removal_mask`` to 1."""
    words = tuple(hashes.tolist())
    vocabulary = np.sort(hashes)
    bigrams = np.sort(_bigram_keys(hashes))
    for excerpt in sorted(excerpts, key=lambda e: (-len(e.words), e)):
        if 0 not in removal_mask:
            return
        source = np.frombuffer(excerpt.words, "<u4")
        if _count_in_sorted(bigrams, _bigram_keys(source)) < settings.min_shared_pairs:
            continue
        if _count_in_sorted(vocabulary, source) < settings.min_shared_words:
            continue
        source = source.tolist()
        aligner = Aligner(words, source, settings.min_identity, settings.reach)
        for chain in _candidate_chains(
            excerpt.chains, words, source, removal_mask, settings
        ):
            runs = [Match(x, end, y, y + end - x) for x, end, y in chain]
            for match in _iter_alignments(
                aligner, runs, removal_mask, settings.min_words
            ):
                size = match.end - match.start
                if size >= settings.min_words and not _is_range_removed(
                    removal_mask, match.start, match.end
                ):
                    removal_mask[match.start : match.end] = b"\1" * size
                    origin = excerpt.source_id, excerpt.low + match.source_start
                    yield match.start, size, *origin, match.identity


def _bigram_keys(hashes: np.ndarray) -> np.ndarray:
    return hashes[:-1].astype(np.uint64) << 32 | hashes[1:]


def _count_in_sorted(sorted_values: np.ndarray, queries: np.ndarray) -> int:
    if not len(sorted_values):
        return 0
    queries = np.sort(queries)
    return np.count_nonzero(
        sorted_values.take(sorted_values.searchsorted(queries), mode="clip") == queries
    )


def _candidate_chains(
    chains: list,
    words: tuple,
    source: list,
    removal_mask: bytearray,
    settings: PassageSettings,
) -> Iterator[list]:
    """Yield chains that could extend ``removal_mask``, checking its current state for each one."""
    source_vocab = None
    for chain in chains:
        start = max(0, chain[0][0] - settings.reach)
        end = chain[-1][1] + settings.reach
        if _is_range_removed(removal_mask, start, end):
            continue
        if chain[-1][1] - chain[0][0] < settings.min_words:
            # A passage must start and end with words that occur in its source.
            source_vocab = source_vocab or set(source)
            context = words[start:end]
            positions = range(start, start + len(context))
            start = next(
                compress(positions, map(source_vocab.__contains__, context)), end
            )
            end = (
                next(
                    compress(
                        positions[::-1],
                        map(source_vocab.__contains__, reversed(context)),
                    ),
                    -1,
                )
                + 1
            )
        if end - start >= settings.min_words and not _is_range_removed(
            removal_mask, start, end
        ):
            yield chain


def _is_range_removed(removal_mask: bytearray, start: int, end: int) -> bool:
    return removal_mask.find(0, start, end) < 0


def _iter_alignments(
    aligner: Aligner, runs: list[Match], removal_mask: bytearray, min_words: int
) -> Iterator[Match]:
    """Yield the chain's best alignments, then a long one through each run not yet fully removed."""
    yield from aligner.align(runs)
    for run in runs:
        if not _is_range_removed(removal_mask, run.start, run.end) and (
            match := aligner.through(run, min_words)
        ):
            yield match


def _candidate_windows(
    words: Runs,
    hashes: np.ndarray,
    is_removed: np.ndarray,
    is_matched: np.ndarray,
    is_copy: np.ndarray,
    settings: PassageSettings,
) -> pa.Array:
    """Return each text's windows of ``min_words`` words that contain no first-occurrence seed.

    A fully removed window is not ``is_open``, but may still be a first occurrence. It is omitted
    only if it occurs earlier in the same text, or ``is_copy`` shows an earlier document has it.
    """
    hasher = SpanHasher(hashes)
    size = settings.min_words
    doc_indices, positions, remaining = word_positions(words)
    kmers, minimizer_indices = _minimizers(hasher, len(hashes), settings)
    seeds = _deduplicate_sorted(minimizer_indices[remaining >= settings.seed_span])
    is_first = np.zeros(len(hashes), bool)
    is_first[
        seeds[np.unique(kmers[seeds] + doc_indices[seeds].view(np.uint64), True)[1]]
    ] = True
    first_cumsum = sizes_to_offsets((is_first & ~is_matched)[minimizer_indices])
    removed_cumsum = sizes_to_offsets(is_removed)

    starts = np.flatnonzero(remaining >= size)
    starts = starts[
        first_cumsum[starts + size - settings.seed_span + 1] == first_cumsum[starts]
    ]
    is_open = removed_cumsum[starts + size] - removed_cumsum[starts] < size
    keep_mask = is_open | ~is_copy[starts]
    starts = starts[keep_mask]
    is_open = is_open[keep_mask]
    keys = hasher(starts, starts + size)
    keep_mask = is_open.copy()
    keep_mask[np.unique(keys + doc_indices[starts].view(np.uint64), True)[1]] = True
    starts = starts[keep_mask]
    is_open = is_open[keep_mask]
    fields = positions[starts].astype(np.int32), keys[keep_mask].view(np.int64)
    windows = pa.StructArray.from_arrays(
        [*fields, is_open], ["position", "seed", "is_open"]
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(starts, words.bounds).astype(np.int32), windows
    )


def _compute_removals(column: pa.Array, found: pa.Array) -> tuple:
    texts = Texts.utf8(column)
    words = texts.words()
    n_removed = [0] * len(column)
    spans = [[]] * len(column)
    passages = [[]] * len(column)
    for doc, doc_passages in enumerate(found.to_pylist()):
        if doc_passages:
            passages[doc] = _merge_overlapping_passages(
                passage.values() for passage in doc_passages
            )
            span_lengths = np.zeros(
                words.bounds[doc + 1] - words.bounds[doc] + 1, np.int64
            )
            np.maximum.at(
                span_lengths,
                [p["word"] for p in doc_passages],
                [p["n_words"] for p in doc_passages],
            )
            word_spans = np.flatnonzero(
                np.diff(coverage_mask(span_lengths), prepend=False)
            ).reshape(-1, 2)
            n_removed[doc], spans[doc] = np.diff(
                word_spans
            ).sum(), texts.character_spans(words, doc, word_spans)
    return words.counts, n_removed, spans, passages


def _merge_overlapping_passages(passages: Iterable[Iterable]) -> list[tuple]:
    """Merge overlapping exact passages from the same source. Input must be sorted by position."""
    merged = []
    for start, size, source_id, source_start, identity in passages:
        if merged and identity == 1:
            prev_start, prev_size, *origin, prev_identity = merged[-1]
            if (
                prev_identity == 1
                and origin[0] == source_id
                and start < prev_start + prev_size
            ):
                merged[-1] = (
                    prev_start,
                    max(prev_size, start + size - prev_start),
                    *origin,
                    identity,
                )
                continue
        merged.append((start, size, source_id, source_start, identity))
    return merged
