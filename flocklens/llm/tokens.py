"""Token ids for many texts, with each distinct word tokenised only once."""

from collections.abc import Sequence
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

from flocklens.llm.texts import byte_set, split_at_offsets, sizes_to_offsets

# The bytes with which no white space character starts in UTF-8.
_STARTS_WORD = ~byte_set(bytes([*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]))
_WORDS_PER_CALL = 256


class EncodedTexts(NamedTuple):
    """Texts as references into a table of id lists; ``lengths`` is each text's number of ids."""

    table: pa.Array
    references: np.ndarray
    lengths: np.ndarray

    def ids(self) -> np.ndarray:
        """The ids of all texts, end to end."""
        return self.table.take(self.references).flatten().to_numpy()


class Encoder:
    """Gives exactly the ids of a ``tokenizers`` definition. Special tokens are ordinary text.

    A byte-level tokenizer always starts a token at a space that precedes a word, so texts are cut
    there and equal parts share their ids. Any other tokenizer gets the texts whole.
    """

    def __init__(self, definition: str):
        self._tokenizer = tokenizer = Tokenizer.from_str(definition)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        splitter = tokenizer.pre_tokenizer
        self._by_word = (
            tokenizer.normalizer is None
            and isinstance(splitter, pre_tokenizers.ByteLevel)
            and splitter.use_regex
            and not splitter.add_prefix_space
            and all(
                token.special for token in tokenizer.get_added_tokens_decoder().values()
            )
        )
        tokens = map(tokenizer.id_to_token, range(tokenizer.get_vocab_size()))
        self._token_bytes = np.fromiter(
            (len(token or "") for token in tokens), np.int32
        )

    def encode(self, parts: Sequence[pa.Array]) -> list[EncodedTexts]:
        """Encode arrays of texts together; the more there are, the more words they share."""
        if not self._by_word:
            return [self._encode_whole(texts) for texts in parts]
        split = [_split_before_words(texts) for texts in parts]
        coded = (
            pa.chunked_array([words for words, _ in split])
            .dictionary_encode()
            .combine_chunks()
        )
        distinct = coded.dictionary
        numbers = coded.indices.to_numpy()
        step = 64 * _WORDS_PER_CALL
        tables = [
            self._encode_words(distinct[i : i + step])
            for i in range(0, len(distinct), step)
        ]
        table = pa.chunked_array(tables, pa.list_(pa.uint32())).combine_chunks()
        sizes = pc.list_value_length(table).to_numpy()
        references = np.split(
            numbers, np.cumsum([len(words) for words, _ in split])[:-1]
        )
        return [
            EncodedTexts(table, own, np.diff(sizes_to_offsets(sizes.take(own))[bounds]))
            for own, (_, bounds) in zip(references, split, strict=True)
        ]

    def _ids(self, texts: Sequence[str]) -> list[list[int]]:
        """One text per call keeps the work on the task's own core."""
        encode = self._tokenizer.encode_batch_fast
        return [encode([text], add_special_tokens=False)[0].ids for text in texts]

    def _encode_whole(self, texts: pa.Array) -> EncodedTexts:
        table = pa.array(self._ids(texts.to_pylist()), pa.list_(pa.uint32()))
        return EncodedTexts(
            table, np.arange(len(texts)), pc.list_value_length(table).to_numpy()
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Tokenise words in long strings, and deal the ids out again by their sizes in bytes."""
        edges = sizes_to_offsets(pc.binary_length(words).to_numpy())
        data = _string_bytes(words)
        may_follow = _word_starts(data)[edges[:-1]] & (np.diff(edges) > 1)
        may_follow[::_WORDS_PER_CALL] = False
        joined = (
            split_at_offsets(data, edges[np.append(~may_follow, True)])
            .cast(pa.string())
            .to_pylist()
        )
        ids = np.fromiter(chain.from_iterable(self._ids(joined)), np.uint32)
        bounds = np.searchsorted(sizes_to_offsets(self._token_bytes[ids]), edges)
        return pa.ListArray.from_arrays(bounds.astype(np.int32), ids)


def _string_bytes(strings: pa.Array) -> np.ndarray:
    strings = strings.cast(pa.binary())
    _, offsets, data = strings.buffers()
    start, end = np.frombuffer(offsets, np.int32)[
        [strings.offset, strings.offset + len(strings)]
    ]
    return np.frombuffer(data or b"", np.uint8)[start:end]


def _word_starts(data: np.ndarray) -> np.ndarray:
    """Marks the spaces that precede a word, among the positions up to and including the end."""
    marks = np.zeros(len(data) + 1, bool)
    marks[: max(len(data) - 1, 0)] = (data[:-1] == ord(" ")) & _STARTS_WORD.take(
        data[1:]
    )
    return marks


def _split_before_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The texts' non-empty parts, and the number of each text's first part."""
    data = _string_bytes(texts)
    bounds = sizes_to_offsets(pc.binary_length(texts).to_numpy())
    marks = _word_starts(data)
    marks[bounds] = True
    edges = np.flatnonzero(marks)
    return split_at_offsets(data, edges), np.searchsorted(edges, bounds)
