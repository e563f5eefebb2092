"""Flat array representation of text batches, for vectorised processing without per-word loops."""

import unicodedata
from collections.abc import Sequence
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

LINE_BREAK, SPACE = ord("\n"), ord(" ")

# An odd multiplier (2^64 over the golden ratio) and the two multipliers of SplitMix64.
HASH_BASE = 0x9E3779B97F4A7C15
_MIX_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
_POWER_CACHE_SIZE = 5 << 17


def byte_set(members: bytes) -> np.ndarray:
    """Return a 256-entry boolean lookup table that is true for the bytes in ``members``."""
    table = np.zeros(256, bool)
    table[list(members)] = True
    return table


class Runs(NamedTuple):
    """Contiguous spans of a flat array. Text ``i`` has runs ``bounds[i]:bounds[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of runs in each text."""
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The text index of each run."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values``, one integer per run, by text."""
        return np.diff(sizes_to_offsets(values)[self.bounds])


class Texts(NamedTuple):
    """Concatenated, newline-terminated texts. Text ``i`` starts at offset ``bounds[i]``."""

    symbols: np.ndarray
    bounds: np.ndarray

    @classmethod
    def utf8(cls, texts: pa.Array) -> "Texts":
        """Build a batch whose symbols are UTF-8 bytes."""
        joined = pc.binary_join_element_wise(texts.cast(pa.string()), "", "\n")
        bounds = sizes_to_offsets(pc.binary_length(joined).to_numpy())
        return cls(np.frombuffer(joined.buffers()[2], np.uint8, bounds[-1]), bounds)

    @classmethod
    def code_points(cls, texts: Sequence[str]) -> "Texts":
        """Build a batch whose symbols are Unicode code points."""
        symbols = np.frombuffer("\n".join([*texts, ""]).encode("utf-32-le"), np.uint32)
        return cls(symbols, sizes_to_offsets([len(text) + 1 for text in texts]))

    def folded(self, categories: str = "LM") -> "Texts":
        """Lowercase code points in the Unicode ``categories`` and replace the rest with spaces."""
        counts = np.bincount(self.symbols)
        table = np.full(len(counts), SPACE, np.uint32)
        for character in map(chr, np.flatnonzero(counts)):
            if unicodedata.category(character)[0] in categories:
                table[ord(character)] = ord(character.lower()[0])
        return Texts(table.take(self.symbols), self.bounds)

    def runs(self, mask: np.ndarray) -> Runs:
        """Return the maximal runs of true values in ``mask``, which must be false at newlines."""
        edges = np.flatnonzero(np.diff(mask, prepend=False))
        starts = edges[0::2].copy()
        ends = edges[1::2].copy()
        return Runs(starts, ends, np.searchsorted(starts, self.bounds))

    def words(self) -> Runs:
        """Return the byte spans delimited by ASCII whitespace."""
        is_not_break = (self.symbols < ord("\t")) | (self.symbols > ord("\r"))
        return self.runs(is_not_break & (self.symbols != SPACE))

    def strings(self, runs: Runs) -> pa.Array:
        """Return the bytes of each run as an Arrow binary array."""
        offsets = np.zeros(2 * len(runs.starts) + 1, np.int32)
        offsets[1::2], offsets[2::2] = runs.starts, runs.ends
        return split_at_offsets(self.symbols, offsets).take(
            np.arange(1, len(offsets), 2)
        )

    def character_spans(
        self, words: Runs, text_index: int, word_ranges: np.ndarray
    ) -> list[tuple]:
        """Convert (start, end) word ranges in UTF-8 text ``text_index`` to code point spans.

        Each span extends to the next word, so it includes trailing whitespace and punctuation.
        """
        start, end = self.bounds[text_index : text_index + 2]
        word_starts = words.starts[
            words.bounds[text_index] : words.bounds[text_index + 1]
        ]
        offsets = np.append(word_starts, end - 1)[word_ranges] - start
        continuations = np.flatnonzero((self.symbols[start:end] & 0xC0) == 0x80)
        return list(
            map(tuple, (offsets - np.searchsorted(continuations, offsets)).tolist())
        )


def split_at_offsets(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return the byte strings between consecutive offsets, without copying ``data``."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int32, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def sizes_to_offsets(sizes) -> np.ndarray:
    """Convert item sizes to start offsets, followed by the end offset of the last item."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, dtype=np.int64, out=offsets[1:])
    return offsets


def coverage_mask(span_lengths: np.ndarray) -> np.ndarray:
    """Return a mask of the positions covered by any span ``[i, i + span_lengths[i])``."""
    positions = np.arange(len(span_lengths))
    return np.maximum.accumulate(positions + span_lengths) > positions


class Tally(NamedTuple):
    """Sparse per-text value counts, sorted by ``owners``.

    Text ``owners[i]`` contains ``counts[i]`` occurrences of ``values[numbers[i]]``.
    """

    values: np.ndarray
    owners: np.ndarray
    numbers: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, text_ids: np.ndarray, values: np.ndarray) -> "Tally":
        """Count the occurrences of each value in each text."""
        encoded = pa.array(values).dictionary_encode()
        pairs, counts = np.unique(
            (text_ids << 32) | encoded.indices.to_numpy(), return_counts=True
        )
        return cls(
            encoded.dictionary.to_numpy(), pairs >> 32, pairs & 0xFFFFFFFF, counts
        )

    def texts_per_value(self) -> np.ndarray:
        """Return the document frequency of each entry in ``values``."""
        return np.bincount(self.numbers, minlength=len(self.values))

    def per_text(self, entries: np.ndarray, num_texts: int) -> pa.ListArray:
        """Group ``entries``, aligned with ``counts``, into one list per text."""
        bounds = np.searchsorted(self.owners, np.arange(num_texts + 1))
        return pa.ListArray.from_arrays(bounds.astype(np.int32), entries)


def sort_order(*keys: np.ndarray) -> np.ndarray:
    """Return the indices of a stable sort by integer keys, most significant key first.

    Sorting values is much faster than ``np.lexsort``, so the varying bits of the keys are packed
    into as few 64-bit radix digits as possible, reserving the low bits for the row index.
    """
    order = indices = np.arange(len(keys[0]))
    index_bits = len(indices).bit_length()
    digits = []
    used_bits = 64
    for key in reversed(keys if len(indices) else ()):
        values = key.astype(np.uint64) - key.min().astype(np.uint64)
        bits_left = int(values.max()).bit_length()
        while bits_left:
            if used_bits == 64:
                digits = [*digits, np.zeros_like(values)]
                used_bits = index_bits
            digits[-1] |= values << used_bits
            shift = min(bits_left, 64 - used_bits)
            values = values >> shift
            bits_left = bits_left - shift
            used_bits = used_bits + shift
    for digit in digits:
        sorted_keys = np.sort(digit.take(order) | indices.view(np.uint64))
        order = order.take(sorted_keys.view(np.int64) & (1 << index_bits) - 1)
    return order


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix 64-bit values so that every output bit depends on every input bit."""
    for multiplier in _MIX_MULTIPLIERS:
        values = (values >> np.uint64(30)) ^ values
        values *= np.uint64(multiplier)
    values ^= values >> np.uint64(31)
    return values


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.broadcast_to(np.uint64(base), count))


@cache
def _cached_powers(base: int) -> np.ndarray:
    """Compute and cache enough powers of ``base`` for a typical batch of texts."""
    return _powers(base, _POWER_CACHE_SIZE)


class SpanHasher:
    """64-bit polynomial hasher that uses prefix sums to hash any array span in constant time."""

    def __init__(self, symbols: np.ndarray):
        count = len(symbols) + 1
        powers, self._inverses = (
            (
                _cached_powers(base)[:count]
                if count <= _POWER_CACHE_SIZE
                else _powers(base, count)
            )
            for base in (HASH_BASE, pow(HASH_BASE, -1, 2**64))
        )
        self._sums = np.empty(count, np.uint64)
        self._sums[0], self._sums[1:] = 0, symbols
        self._sums[1:] *= powers[:-1]
        np.cumsum(self._sums, out=self._sums)

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        polynomial = (
            self._sums.take(ends) - self._sums.take(starts)
        ) * self._inverses.take(starts)
        return mix64(
            polynomial * np.uint64(HASH_BASE) + (ends - starts).astype(np.uint64)
        )

    def windows(self, size: int) -> np.ndarray:
        """Hash every sliding window of ``size`` symbols, in order."""
        polynomial = (self._sums[size:] - self._sums[:-size]) * self._inverses[:-size]
        return mix64(polynomial * np.uint64(HASH_BASE) + np.uint64(size))


def hash_words(column: pa.Array) -> tuple[Runs, np.ndarray]:
    """Return the word spans and their hashes, ignoring ASCII case."""
    texts = Texts.utf8(pc.ascii_lower(column))
    words = texts.words()
    return words, SpanHasher(texts.symbols)(words.starts, words.ends)


def word_positions(words: Runs) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each word's text index, position in the text, and remaining word count (inclusive)."""
    text_ids = words.owners
    positions = np.arange(len(text_ids)) - words.bounds[text_ids]
    return text_ids, positions, words.counts[text_ids] - positions
