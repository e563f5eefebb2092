"""Interpolated Kneser-Ney character models (Chen and Goodman, 1998), counted and smoothed in Spark.

Input text is normalised to lower-case letters, with a single space between words.
"""

from collections import Counter, defaultdict
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flocklens.llm.batches import combine_counts, map_slices
from flocklens.llm.texts import HASH_BASE, SPACE, Texts
from flocklens.sources.scratch import materialize

ALPHABET_SIZE = 1 << 16
"""Number of characters in the uniform distribution that every model ultimately backs off to."""
MAX_MODELS = 1000


class HashArray(NamedTuple):
    """A map from 64-bit hashes to numbers, stored as two arrays sorted by hash."""

    keys: np.ndarray
    values: np.ndarray

    def get(self, hashes: np.ndarray, default: float) -> np.ndarray:
        """Look up each hash, returning ``default`` for missing keys."""
        if not len(self.keys):
            return np.full(len(hashes), default)
        indices = np.minimum(np.searchsorted(self.keys, hashes), len(self.keys) - 1)
        return np.where(self.keys[indices] == hashes, self.values[indices], default)


class CharModel(NamedTuple):
    """P(c | h) = weights[hc] + backoffs[h] * P(c | h without its first character)."""

    weights: HashArray
    backoffs: HashArray


class NGrams(NamedTuple):
    """Text ``i`` has the n-grams ``rows[numbers[bounds[i]:bounds[i + 1]]]``, one per character."""

    rows: np.ndarray
    numbers: np.ndarray
    bounds: np.ndarray


def letters(texts: Sequence[str]) -> Texts:
    """Normalise texts to lower-case letters and spaces, preserving character positions."""
    return Texts.code_points(texts).folded()


def hash_rows(rows: np.ndarray) -> np.ndarray:
    """Compute a 64-bit polynomial hash of each row of code points."""
    hashes = np.ones(len(rows), np.uint64)
    for column in rows.T:
        hashes *= np.uint64(HASH_BASE)
        hashes += column
    return hashes


def hash_ngram(ngram: str) -> int:
    """Hash a single string with the same function as ``hash_rows``."""
    value = 1
    for character in ngram:
        value = (value * HASH_BASE + ord(character)) % 2**64
    return value


def extract_ngrams(texts: Texts, order: int) -> NGrams:
    """Extract n-grams from one or more normalised texts, left-padding each text with spaces."""
    is_letter = texts.symbols != SPACE
    positions = np.flatnonzero(is_letter | np.roll(is_letter, 1))
    bounds = np.searchsorted(positions, texts.bounds)
    pad_positions = np.repeat(bounds, order - 1)
    windows = sliding_window_view(
        np.insert(texts.symbols[positions], pad_positions, SPACE), order
    )
    starts = np.repeat(np.arange(len(bounds) - 1) * (order - 1), np.diff(bounds))
    starts += np.arange(len(positions))
    encoded = pa.array(hash_rows(windows)[starts]).dictionary_encode()
    indices = encoded.indices.to_numpy()
    unique_starts = np.zeros(len(encoded.dictionary), np.int64)
    unique_starts[indices] = starts
    return NGrams(windows[unique_starts], indices, bounds)


def ngram_probabilities(models: Sequence[CharModel], rows: np.ndarray) -> np.ndarray:
    """Return, per model, the probability of each row's last character given the preceding ones."""
    if not rows.shape[1]:
        return np.full((len(models), len(rows)), 1 / ALPHABET_SIZE)
    _, unique_indices, suffix_indices = np.unique(hash_rows(rows[:, 1:]), True, True)
    probs = ngram_probabilities(models, rows[unique_indices, 1:]).take(
        suffix_indices, axis=1
    )
    ngrams, ngram_indices = np.unique(hash_rows(rows), return_inverse=True)
    contexts, context_indices = np.unique(hash_rows(rows[:, :-1]), return_inverse=True)
    for model_probs, model in zip(probs, models, strict=True):
        model_probs *= model.backoffs.get(contexts, 1.0)[context_indices]
        model_probs += model.weights.get(ngrams, 0.0)[ngram_indices]
    return probs


def count_ngrams(
    docs: DataFrame, order: int, preprocess: Callable[[list[str]], Texts] = letters
) -> DataFrame:
    """Count the occurrences (``n``) of each ``gram`` per non-null ``label``."""
    if order < 2:
        raise ValueError("a character model needs an order of at least 2")

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        for batch in batches:
            for label in batch["label"].unique():
                texts = (
                    batch["text"].filter(pc.equal(batch["label"], label)).to_pylist()
                )
                rows, indices, _ = extract_ngrams(preprocess(texts), order)
                ngrams = pa.array(
                    np.ascontiguousarray(rows).view(f"U{order}").ravel(), pa.string()
                )
                labels = pa.repeat(label, len(rows))
                yield pa.table(
                    {"label": labels, "gram": ngrams, "n": np.bincount(indices)}
                )

    schema = "label string, gram string, n long"
    counts = map_slices(
        docs.select("label", "text"),
        lambda p: combine_counts(count_partition(p)),
        schema,
    )
    return counts.groupBy("label", "gram").agg(F.sum("n").alias("n"))


def fit_char_models(counts: DataFrame, max_ngrams: int) -> dict[str, CharModel]:
    """Fit one model per label from ``count_ngrams`` output, with at most ``max_ngrams`` in total.

    Smoothing uses all counts. If a label exceeds its n-gram quota, the rarest are pruned and their
    probability mass moves to the lower-order context, so every distribution still sums to one.
    """
    ngram_stats = materialize(_smoothing_counts(counts))
    summary = ngram_stats.groupBy(
        "label", F.length("gram").alias("order"), "grade"
    ).agg(
        F.count("*").alias("grams"),
        F.count_if(F.col("n") == 1).alias("once"),
        F.count_if(F.col("n") == 2).alias("twice"),
    )
    summary = summary.groupBy("label").agg(
        F.collect_list(F.struct(*summary.columns[1:]))
    )
    summaries = dict(summary.coalesce(1).take(MAX_MODELS + 1))
    if len(summaries) > MAX_MODELS:
        raise ValueError(f"more than {MAX_MODELS} labels")
    if not summaries:
        return {}

    labels = sorted(summaries)
    min_buckets = [
        _min_frequency_bucket(summaries[label], max_ngrams // len(labels))
        for label in labels
    ]
    min_bucket = F.map_from_arrays(F.lit(labels), F.lit(min_buckets))[F.col("label")]
    top_ngrams = (
        ngram_stats.filter(F.col("grade") >= min_bucket).drop("grade").toArrow()
    )
    return {
        label: _build_model(
            top_ngrams.filter(pc.field("label") == label), summaries[label]
        )
        for label in labels
    }


def _smoothing_counts(counts: DataFrame) -> DataFrame:
    """Compute ``n``, context ``total`` and frequency bucket (``grade``) for n-grams of all orders.

    For lower orders, ``n`` is the continuation count: the number of distinct preceding characters.
    """
    suffixes = counts.selectExpr(
        "*", "explode(sequence(1, length(gram))) AS place"
    ).selectExpr(
        "label",
        "substr(gram, place) AS gram",
        "if(place > 1, substr(gram, place - 1, 1), NULL) AS before",
        "n",
    )
    ngrams = suffixes.groupBy("label", "gram").agg(
        F.expr("coalesce(nullif(size(collect_set(before)), 0), sum(n)) AS n"),
        F.expr("int(4 * log2(sum(n))) AS grade"),
    )
    context_key = "label, left(gram, length(gram) - 1)"
    return ngrams.selectExpr("*", f"sum(n) OVER (PARTITION BY {context_key}) AS total")


def _min_frequency_bucket(summary: Sequence, quota: int) -> int:
    bucket_sizes = Counter()
    for row in summary:
        bucket_sizes[row.grade] += row.grams
    for bucket in sorted(bucket_sizes, reverse=True):
        if (quota := quota - bucket_sizes[bucket]) < 0:
            return bucket + 1
    return 0


def _build_model(ngrams: pa.Table, summary: Sequence) -> CharModel:
    count_of_counts = defaultdict(lambda: np.ones(2))
    for row in summary:
        count_of_counts[row.order] += row.once, row.twice
    parts = []
    for order, (n1, n2) in sorted(count_of_counts.items()):
        subset = ngrams.filter(pc.equal(pc.utf8_length(ngrams["gram"]), order))
        rows = (
            np.array(subset["gram"].to_pylist(), f"U{order}")
            .view(np.uint32)
            .reshape(-1, order)
        )
        weights = (subset["n"].to_numpy() - n1 / (n1 + 2 * n2)) / subset[
            "total"
        ].to_numpy()
        parts.append((hash_rows(rows), hash_rows(rows[:, :-1]), weights))
    keys, contexts, weights = map(np.concatenate, zip(*parts, strict=True))
    sort_order = np.argsort(keys)
    contexts, context_indices = np.unique(contexts[sort_order], return_inverse=True)
    backoffs = 1 - np.bincount(context_indices, weights[sort_order])
    return CharModel(
        HashArray(keys[sort_order], weights[sort_order]), HashArray(contexts, backoffs)
    )
