"""Toxicity scoring that is robust to obfuscated spelling.

Each text is deobfuscated (see ``deobfuscation``), then scored by a sparse logistic model over its
words and word stems. Weights are non-negative, so benign padding cannot lower a score.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flocklens.llm.batches import annotate, combine_counts, map_slices
from flocklens.llm.char_model import letters
from flocklens.llm.deobfuscation import TextRestorer, deobfuscate, fit_restorer
from flocklens.llm.texts import SPACE, SpanHasher, Tally, Texts, mix64
from flocklens.sources.scratch import materialize

_STEM_LENGTHS = range(4, 9)
_SHINGLE_BYTES, _SKETCH_SIZE = 24, 3
_L1_PENALTY, _L2_PENALTY, _SWEEPS = 0.5, 0.02, 60


@dataclass(frozen=True)
class ToxicityModel:
    """A text restorer and a logistic regression model over hashed terms."""

    restorer: TextRestorer
    terms: np.ndarray
    weights: np.ndarray
    intercept: float

    def score(self, column: pa.Array) -> tuple:
        """Return each text's toxicity probability and whether deobfuscation changed the text."""
        texts = column.to_pylist()
        restored = self.restorer.restore(texts)
        freqs = _count_terms(restored, self.terms)
        contributions = self.weights[freqs.values[freqs.numbers]] * np.log2(
            1 + freqs.counts
        )
        logits = self.intercept + np.bincount(
            freqs.owners, contributions, minlength=len(texts)
        )
        return _sigmoid(logits), [a != b for a, b in zip(texts, restored, strict=True)]


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_per_class: int = 10_000,
    max_terms: int = 1000,
) -> ToxicityModel:
    """Fit the restorer on all ``docs`` and the classifier on ``labels`` (``doc_id``, ``toxic``).

    The classifier uses at most ``max_per_class`` documents per class, sampled by hash, and the
    ``max_terms`` terms most associated with the toxic class. Null ids and labels are ignored, and
    exact and near-duplicates count once. Without toxic examples, every score is below 0.5.
    """
    restorer = fit_restorer(docs)
    labels = (
        labels.select("doc_id", F.col("toxic").cast("int"))
        .dropna()
        .filter("toxic IN (0, 1)")
    )
    class_sizes = _class_sizes(labels)
    id_hash = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 40))
    clean, toxic = (
        labels.filter(
            (F.col("toxic") == label) & (id_hash / (1 << 40) * size < 2 * max_per_class)
        )
        .orderBy(id_hash)
        .limit(max_per_class)
        for label, size in enumerate(class_sizes)
    )
    sample = docs.select("doc_id", "text").join(
        F.broadcast(clean.union(toxic)), "doc_id"
    )
    restored = deobfuscate(sample.select("text", "toxic").distinct(), restorer)
    examples = _deduplicate_examples(
        materialize(restored.selectExpr("restored AS text", "toxic"))
    )
    terms = _select_discriminative_terms(examples, max_terms)

    def vectorize(column: pa.Array) -> tuple:
        freqs = _count_terms(column.to_pylist(), terms)
        entries = freqs.values[freqs.numbers], freqs.counts
        return tuple(freqs.per_text(entry, len(column)) for entry in entries)

    matrix = annotate(examples, vectorize, "terms array<int>, counts array<int>").drop(
        "text"
    )
    downsampling_factors = np.maximum(np.array(class_sizes) / max_per_class, 1)
    weights, intercept = _fit_logistic(
        matrix.limit(2 * max_per_class).toArrow(), len(terms)
    )
    intercept += np.log(downsampling_factors[1] / downsampling_factors[0])
    return ToxicityModel(
        restorer, terms[weights > 0], weights[weights > 0], float(intercept)
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score``, the probability that the whole ``text`` is toxic, and ``respelled``.

    Existing columns with these names are overwritten. Null or empty text gets the same score as
    text with no toxic terms. Rows are scored independently, so identical texts get equal scores.
    Duplicate rows, null ids, other columns and empty DataFrames pass through.
    """
    return annotate(docs, model.score, "score double, respelled boolean")


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def _class_sizes(df: DataFrame) -> tuple[int, int]:
    return tuple(df.selectExpr("count_if(toxic = 0)", "count_if(toxic = 1)").first())


def _deduplicate_examples(examples: DataFrame) -> DataFrame:
    """Drop near-duplicates from a bounded sample using MinHash.

    An example is dropped if it shares a label and a MinHash value with one that has a lower id.
    Otherwise every word of a heavily duplicated text would appear predictive of its label.
    """

    def compute_minhash(column: pa.Array) -> tuple:
        texts = Texts.utf8(column)
        starts = np.union1d(texts.words().starts, texts.bounds[:-1])
        offsets = np.searchsorted(starts, texts.bounds)
        ends = np.minimum(
            starts + _SHINGLE_BYTES, np.repeat(texts.bounds[1:], np.diff(offsets))
        )
        hashes = SpanHasher(texts.symbols)(starts, ends)
        permuted = mix64(
            hashes[:, None] + np.arange(_SKETCH_SIZE, dtype=np.uint64)
        ).view(np.int64)
        return (np.minimum.reduceat(permuted, offsets[:-1]).tolist(),)

    examples = examples.withColumn("example", F.xxhash64("text", "toxic"))
    minhashes = annotate(examples, compute_minhash, "marks array<long>")
    minhashes = minhashes.select("example", "toxic", F.explode("marks").alias("mark"))
    min_ids = minhashes.groupBy("toxic", "mark").agg(F.min("example").alias("example"))
    keep_ids = materialize(
        min_ids.groupBy("example").count().filter(F.col("count") == _SKETCH_SIZE)
    )
    return examples.join(F.broadcast(keep_ids), "example", "left_semi").drop("example")


def _extract_terms(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash of every word (with its trailing space) and word stem."""
    folded = letters(texts)
    words = folded.runs(folded.symbols != SPACE)
    hasher = SpanHasher(folded.symbols)
    text_ids = words.owners
    sizes = words.ends - words.starts
    parts = [(text_ids, hasher(words.starts, words.ends + 1))]
    for length in _STEM_LENGTHS:
        long_enough = np.flatnonzero(sizes >= length)
        starts = words.starts[long_enough]
        parts.append((text_ids[long_enough], hasher(starts, starts + length)))
    text_ids, hashes = map(np.concatenate, zip(*parts, strict=True))
    return text_ids, hashes.view(np.int64)


def _count_terms(texts: Sequence[str], terms: np.ndarray) -> Tally:
    """Return per-text term frequencies, identifying each term by its index in ``terms``."""
    text_ids, hashes = _extract_terms(texts)
    term_indices = pc.index_in(hashes, pa.array(terms)).fill_null(-1).to_numpy()
    return Tally.of(text_ids[term_indices >= 0], term_indices[term_indices >= 0])


def _select_discriminative_terms(examples: DataFrame, max_terms: int) -> np.ndarray:
    """Select the terms most overrepresented in toxic texts relative to clean ones, by z-score."""

    def count_docs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        for batch in batches:
            for label in batch["toxic"].unique():
                texts = (
                    batch["text"].filter(pc.equal(batch["toxic"], label)).to_pylist()
                )
                freqs = Tally.of(*_extract_terms(texts))
                labels = pa.repeat(label, len(freqs.values))
                counts = freqs.texts_per_value()
                yield pa.table({"term": freqs.values, "toxic": labels, "n": counts})

    num_clean, num_toxic = _class_sizes(examples)
    schema = "term long, toxic int, n long"
    counts = map_slices(
        examples, lambda batches: combine_counts(count_docs(batches)), schema
    )
    counts = counts.groupBy("term").agg(
        F.expr("sum(n * toxic) AS hits"), F.sum("n").alias("n")
    )
    term_rate = F.col("n") / (num_clean + num_toxic + 1)
    z_score = (F.col("hits") - num_toxic * term_rate) / F.sqrt(
        term_rate * (1 - term_rate)
    )
    ranked = counts.filter((F.col("hits") > 1) & (z_score > 0)).orderBy(
        z_score.desc(), "term"
    )
    return np.array([row.term for row in ranked.take(max_terms)], np.int64)


def _fit_logistic(matrix: pa.Table, width: int) -> tuple[np.ndarray, float]:
    """Fit non-negative elastic-net weights and an intercept using coordinate-wise Newton steps.

    One clean example with no terms is appended so that the fit is defined for empty input.
    """
    labels = np.append(matrix["toxic"].to_numpy(), 0)
    terms = pc.list_flatten(matrix["terms"]).to_numpy()
    by_term = np.argsort(terms, kind="stable")
    offsets = np.searchsorted(terms[by_term], np.arange(1, width))
    rows = np.split(
        pc.list_parent_indices(matrix["terms"]).to_numpy()[by_term], offsets
    )
    values = np.split(
        np.log2(1 + pc.list_flatten(matrix["counts"]).to_numpy()[by_term]), offsets
    )

    weights, intercept, logits = np.zeros(width), 0.0, np.zeros(len(labels))

    def newton_step(
        weight: float, row_indices, feature: np.ndarray, l1_penalty: float
    ) -> float:
        predicted = _sigmoid(logits[row_indices])
        gradient = (
            feature @ (predicted - labels[row_indices])
            + l1_penalty
            + _L2_PENALTY * weight
        )
        hessian = (feature * feature) @ (predicted * (1 - predicted)) + _L2_PENALTY
        return max(-1.0, min(1.0, -gradient / hessian))

    for sweep in range(_SWEEPS):
        delta = newton_step(intercept, slice(None), np.ones(len(labels)), 0.0)
        intercept, logits = intercept + delta, logits + delta
        for j in np.flatnonzero(weights) if sweep % 5 else range(width):
            delta = max(
                -weights[j], newton_step(weights[j], rows[j], values[j], _L1_PENALTY)
            )
            weights[j] += delta
            logits[rows[j]] += delta * values[j]
    return weights, intercept
