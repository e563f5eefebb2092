"""Quality rules that filter out short and repetitive documents using a word-level suffix array.

Adjacent suffixes with a common prefix form an LCP interval, which lists the occurrences of one
repeated word sequence. The deepest interval containing a suffix gives the longest repeat starting
at that position. Every repeat is contained in one of these that is also left-maximal.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from flocklens.llm.batches import annotate
from flocklens.llm.suffixes import SuffixArray
from flocklens.llm.texts import LINE_BREAK, Runs, Texts, byte_set, coverage_mask

_SYMBOLS = byte_set(b"#*$%&|<>")
_METRICS_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,"
    " base_failed boolean, kept boolean, n_maximal_repeats long, longest_repeat long,"
    " repeat_fraction double"
)


@dataclass(frozen=True)
class RepetitionLimits:
    """Repetition thresholds. The first three configure the base rules; lengths are in words."""

    min_words: int = 50
    window: int = 3
    max_window_percent: int = 50
    min_repeat: int = 8
    max_repeat_fraction: float = 0.3
    max_repeat: int = 200


def apply_repetition_rules(
    docs: DataFrame, limits: RepetitionLimits | None = None
) -> DataFrame:
    """Compute repetition metrics for each text and flag the rows that pass as ``kept``.

    Words are split on ASCII whitespace. Adds these columns, replacing any of the same name:

    - ``n_words``, ``word_chars`` (code points in words) and ``n_symbols`` (any of ``#*$%&|<>``);
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line;
    - ``n_repeat_words``: words covered by a repeated n-gram of ``window`` words;
    - ``base_failed``: too few words, or more than ``max_window_percent`` of them repeated;
    - ``n_maximal_repeats``: occurrences of repeats of at least ``min_repeat`` words that are not
      inside a longer repeat, and ``repeat_fraction``: the fraction of ``word_chars`` they cover;
    - ``longest_repeat``: length of the longest repeated word sequence, overlaps allowed;
    - ``kept``: the base rules pass, and neither of the last two metrics exceeds its limit.

    Null and empty texts have no words and fail. Texts are never truncated. Rows are evaluated
    independently, so duplicate rows, null ids and other columns are preserved, and empty input
    gives empty output. Limits are inclusive.
    """
    return annotate(
        docs,
        partial(_compute_metrics, limits=limits or RepetitionLimits()),
        _METRICS_SCHEMA,
    )


def _compute_metrics(column: pa.Array, limits: RepetitionLimits) -> tuple:
    texts = Texts.utf8(column)
    words = texts.words()
    continuations = np.flatnonzero((texts.symbols & 0xC0) == 0x80)
    word_lengths = words.ends - words.starts
    word_lengths -= np.bincount(
        np.searchsorted(words.ends, continuations), minlength=len(word_lengths)
    )
    word_chars = words.totals(word_lengths)
    n_symbols = np.diff(
        np.searchsorted(np.flatnonzero(_SYMBOLS.take(texts.symbols)), texts.bounds)
    )

    repeat_lengths, longest = _longest_repeats(texts, words)
    n_repeat_words = words.totals(
        coverage_mask(repeat_lengths * (repeat_lengths >= limits.window))
    )
    too_repetitive = 100 * n_repeat_words > limits.max_window_percent * words.counts
    base_failed = (words.counts < limits.min_words) | too_repetitive

    is_maximal = (repeat_lengths >= limits.min_repeat) & (
        np.diff(repeat_lengths, prepend=0) >= 0
    )
    fraction = words.totals(
        word_lengths * coverage_mask(repeat_lengths * is_maximal)
    ) / np.maximum(word_chars, 1)
    passed = (
        ~base_failed
        & (fraction <= limits.max_repeat_fraction)
        & (longest <= limits.max_repeat)
    )
    base_metrics = (
        words.counts,
        word_chars,
        n_symbols,
        _count_duplicate_lines(texts, words),
        n_repeat_words,
    )
    return (
        *base_metrics,
        base_failed,
        passed,
        words.totals(is_maximal),
        longest,
        fraction,
    )


def _encode_runs_per_text(texts: Texts, runs: Runs) -> tuple[np.ndarray, int]:
    """Dictionary-encode runs per text, returning the codes and the code stride between texts.

    Codes are equal only for identical runs in the same text. Multiples of the stride are unused.
    """
    encoded = texts.strings(runs).dictionary_encode()
    stride = len(encoded.dictionary) + 1
    return runs.owners * stride + encoded.indices.to_numpy() + 1, stride


def _longest_repeats(texts: Texts, words: Runs) -> tuple[np.ndarray, np.ndarray]:
    """Return the length of the longest repeat starting at each word, and the maximum per text."""
    codes, stride = _encode_runs_per_text(texts, words)
    text_indices = np.arange(len(words.counts))
    suffixes = SuffixArray(np.insert(codes, words.bounds[1:], text_indices * stride))
    lcp = np.pad(suffixes.common_prefixes(), 1)
    repeat_lengths = np.empty_like(suffixes.order)
    repeat_lengths[suffixes.order] = np.maximum(lcp[:-1], lcp[1:])
    longest = np.maximum.reduceat(repeat_lengths, words.bounds[:-1] + text_indices)
    return np.delete(repeat_lengths, words.bounds[1:] + text_indices), longest


def _count_duplicate_lines(texts: Texts, words: Runs) -> np.ndarray:
    lines = texts.runs(texts.symbols != LINE_BREAK)
    first_word, end_word = np.searchsorted(words.starts, [lines.starts, lines.ends])
    is_duplicate = end_word > first_word
    is_duplicate[
        np.unique(_encode_runs_per_text(texts, lines)[0], return_index=True)[1]
    ] = False
    return lines.totals(is_duplicate)
