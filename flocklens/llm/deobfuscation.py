"""Restore words obfuscated with leetspeak, spacing or repeated letters.

Obfuscation is modeled as a noisy channel. Each character in a suspicious span has a few weighted
candidates, and the Viterbi algorithm finds the most likely path through this lattice under the
combined character and channel models. Outside these spans the lattice has a single path, so no
decoding is needed.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from functools import cached_property, lru_cache

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flocklens.llm import char_model
from flocklens.llm.batches import annotate
from flocklens.llm.char_model import ALPHABET_SIZE, CharModel, hash_ngram
from flocklens.llm.texts import SPACE, Texts, byte_set, sizes_to_offsets

# Maps each digit or symbol to the letters it commonly replaces.
LOOKALIKES = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "bg",
    "7": "t",
    "8": "b",
    "9": "g",
    "!": "il",
    "$": "s",
    "*": "aeiou",
    "+": "t",
    "@": "a",
    "|": "il",
}
# Soft hyphen, zero-width space, non-joiner and joiner, and word joiner.
_INVISIBLE = "\u00ad\u200b\u200c\u200d\u2060"
# Channel model costs, in nats.
_SUBSTITUTED = 1.5
_SIGN_IN_WORD = 7.0
_SPACED = 2.0
_REPEATED = 2.5

_IS_LOOKALIKE = byte_set("".join(LOOKALIKES).encode())
_IS_PUNCTUATION = byte_set(b"!*|")
_IS_SPACER = byte_set(b" -._~")
_CACHE_SIZE, _LONGEST_CACHED = 1 << 17, 64


class TextRestorer:
    """Deobfuscates texts using a character model. Without a model, texts are left unchanged."""

    def __init__(self, model: CharModel | None, order: int):
        self.model, self.order = model, order

    def __getstate__(self) -> dict:
        """Exclude the caches from pickling; each task builds its own."""
        return {"model": self.model, "order": self.order}

    def restore(self, texts: Sequence[str]) -> list[str]:
        """Return the most likely original form of each text."""
        restored = list(texts)
        if self.model is None:
            return restored
        batch = Texts.code_points(texts)
        spans = find_suspicious_spans(batch, batch.folded())
        span_offsets = np.searchsorted(spans[:, 0], batch.bounds)
        for idx in np.flatnonzero(np.diff(span_offsets)):
            text, parts, cursor = texts[idx], [], 0
            text_spans = (
                spans[span_offsets[idx] : span_offsets[idx + 1]] - batch.bounds[idx]
            )
            for start, end in text_spans.tolist():
                decode = (
                    self._remembered if end - start <= _LONGEST_CACHED else self.decode
                )
                parts += text[cursor:start], decode(text[start:end])
                cursor = end
            restored[idx] = "".join([*parts, text[cursor:]])
        return restored

    @cached_property
    def _remembered(self) -> Callable[[str], str]:
        return lru_cache(_CACHE_SIZE)(self.decode)

    @cached_property
    def surprise(self) -> Callable[[str], float]:
        """Surprisal function for an n-gram's last character, in nats. Repeated spaces cost 0."""
        weights, backoffs = (
            dict(zip(k.tolist(), v.tolist(), strict=True)) for k, v in self.model
        )

        @lru_cache(_CACHE_SIZE)
        def compute_surprisal(ngram: str) -> float:
            if not ngram or ngram.endswith("  "):
                return 0.0 if ngram else math.log(ALPHABET_SIZE)
            backoff_prob = backoffs.get(hash_ngram(ngram[:-1]), 1.0) * math.exp(
                -compute_surprisal(ngram[1:])
            )
            return -math.log(weights.get(hash_ngram(ngram), 0.0) + backoff_prob)

        return compute_surprisal

    def decode(self, span_text: str) -> str:
        """Return the lowest-cost Viterbi decoding of a span between two word boundaries."""
        surprisal = self.surprise
        context_size = self.order - 1
        paths, spelled_out = {" ": (0.0, None)}, is_spelled_out(span_text)
        for char in span_text:
            next_paths = {}
            for context, (cost, backpointer) in paths.items():
                for model_char, output_char, channel_cost in lattice_arcs(
                    char, context[-1], spelled_out
                ):
                    total_cost = (
                        cost
                        + channel_cost
                        + (surprisal(context + model_char) if model_char else 0.0)
                    )
                    state = (context + model_char)[-context_size:]
                    if state not in next_paths or total_cost < next_paths[state][0]:
                        next_paths[state] = total_cost, (backpointer, output_char)
            paths = next_paths

        _, backpointer = paths[
            min(paths, key=lambda state: paths[state][0] + surprisal(state + " "))
        ]
        reversed_chars = []
        while backpointer:
            backpointer, output_char = backpointer
            reversed_chars.append(output_char)
        return "".join(reversed(reversed_chars))


def is_spelled_out(span_text: str) -> bool:
    """Check if every second character is the same separator, making a real word break unlikely."""
    return (
        len(span_text) > 4
        and len(set(span_text[1::2])) == 1
        and not span_text[1].isalnum()
    )


def lattice_arcs(
    char: str, prev_char: str, spelled_out: bool
) -> Iterator[tuple[str, str, float]]:
    """Yield one character's lattice arcs as (model character, output character, channel cost)."""
    if char.isalpha() or not (char.isascii() or char in _INVISIBLE):
        candidates = char.lower()[0]
        yield candidates, char, 0.0
    elif candidates := LOOKALIKES.get(char, ""):
        yield " ", char, _SIGN_IN_WORD
        for letter in candidates:
            yield letter, letter, _SUBSTITUTED
        if spelled_out and char in "*+|":
            yield "", "", 0.0
    else:
        yield " ", char, _SPACED if spelled_out else 0.0
        yield "", "", 0.0 if spelled_out else _SPACED
    if prev_char in candidates:
        yield "", "", _REPEATED


def find_suspicious_spans(texts: Texts, folded: Texts) -> np.ndarray:
    """Return (start, end) rows for words with lookalikes, repeated letters or inner separators."""
    codes = folded.symbols
    is_letter = codes != SPACE
    char_bytes = np.minimum(texts.symbols, 0xFF).astype(np.uint8)
    char_bytes[np.isin(texts.symbols, list(map(ord, _INVISIBLE)), kind="sort")] = ord(
        "-"
    )
    lookalike_pos = np.flatnonzero(_IS_LOOKALIKE.take(char_bytes))
    # Treat punctuation as a letter substitute only if the word continues after it.
    in_token = is_letter.copy()
    in_token[lookalike_pos] = ~_IS_PUNCTUATION[char_bytes[lookalike_pos]]
    lookalike_pos = lookalike_pos[in_token[lookalike_pos] | in_token[lookalike_pos + 1]]
    in_token[lookalike_pos] = True
    starts, ends, _ = texts.runs(in_token)
    if not len(starts):
        return np.zeros((0, 2), np.int64)

    sizes = ends - starts
    separators = char_bytes[ends[:-1]]
    joins_next = (starts[1:] - ends[:-1] == 1) & _IS_SPACER[separators]
    joins_next &= (separators != SPACE) | (sizes[1:] + sizes[:-1] == 2)
    group_bounds = np.flatnonzero(np.concatenate([[True], ~joins_next, [True]]))
    starts, ends = starts[group_bounds[:-1]], ends[group_bounds[1:] - 1]

    def count_per_span(positions: np.ndarray) -> np.ndarray:
        return np.bincount(np.searchsorted(ends, positions), minlength=len(ends))

    repeats = np.flatnonzero((codes[1:] == codes[:-1]) & is_letter[1:])
    is_elongated = (count_per_span(repeats[1:][np.diff(repeats) == 1]) > 0) | (
        count_per_span(repeats) > 2
    )
    has_letter = np.diff(sizes_to_offsets(sizes)[group_bounds]) > count_per_span(
        lookalike_pos
    )
    is_suspicious = has_letter & (
        (np.diff(group_bounds) > 1) | (count_per_span(lookalike_pos) > 0) | is_elongated
    )
    return np.column_stack([starts[is_suspicious], ends[is_suspicious]])


def _normalize_letters(texts: Sequence[str]) -> Texts:
    batch = Texts.code_points(texts)
    folded = batch.folded()
    for start, end in find_suspicious_spans(batch, folded).tolist():
        folded.symbols[start:end] = SPACE
    return folded


def fit_restorer(
    docs: DataFrame, order: int = 5, max_grams: int = 200_000
) -> TextRestorer:
    """Fit the character model on ``text``, excluding the suspicious spans it will later score."""
    counts_df = char_model.count_ngrams(
        docs.withColumn("label", F.lit("")), order, _normalize_letters
    )
    return TextRestorer(char_model.fit_char_models(counts_df, max_grams).get(""), order)


def deobfuscate(docs: DataFrame, restorer: TextRestorer) -> DataFrame:
    """Add a ``restored`` column with the most likely original ``text`` (empty for null text)."""
    return annotate(
        docs, lambda texts: [restorer.restore(texts.to_pylist())], "restored string"
    )
