import os
import zlib
from collections import defaultdict
from itertools import product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from flocklens.llm import queries
from flocklens.llm.packing import (
    assemble_sequences,
    solve_subset_sum,
    pack_documents,
    plan_windows,
)
from flocklens.llm.tokens import Encoder
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_text,
    read_sample_rows,
)
from tests.support import rows, sample_dir


def read_tokenizer_file(name="byte_bpe_50k.json"):
    return Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


@pytest.fixture(scope="module")
def plain_ids():
    tokenizer = Tokenizer.from_str(read_tokenizer_file())
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encoder():
    return Encoder(read_tokenizer_file())


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.text(" \n\t\u00a0\u2003\u0085\x1c'asé1.日") | st.text(),
        min_size=2,
        max_size=6,
    )
)
def test_encoding_with_word_deduplication_matches_reference_tokenizer(
    encoder, plain_ids, texts
):
    batches = texts[:1], texts[1:]
    for encoded, batch in zip(
        encoder.encode([pa.array(b) for b in batches]), batches, strict=True
    ):
        assert encoded.lengths.tolist() == [len(plain_ids(text)) for text in batch]
        assert encoded.ids().tolist() == [
            token for text in batch for token in plain_ids(text)
        ]


def test_non_byte_level_tokenizer_encodes_unsplit_text():
    tokenizer_json = read_tokenizer_file("word_bpe_49k.json")
    text = "Two  Words\nmore"
    (encoded,) = Encoder(tokenizer_json).encode([pa.array([text])])
    expected = Tokenizer.from_str(tokenizer_json).encode(text, add_special_tokens=False)
    assert encoded.ids().tolist() == expected.ids


@given(
    st.dictionaries(st.integers(1, 30), st.integers(1, 6), max_size=4),
    st.integers(0, 70),
)
def test_subset_sum_matches_brute_force_optimum(size_counts, capacity):
    choices = product(
        *(range(0, size * count + 1, size) for size, count in size_counts.items())
    )
    solution = solve_subset_sum(size_counts.items(), capacity)
    assert sum(solution.elements()) == max(
        total for total in map(sum, choices) if total <= capacity
    )
    assert all(count <= size_counts[size] for size, count in solution.items())


def test_uses_fewer_windows_than_greedy_packing_without_splitting_remainders():
    pieces = list(plan_windows([5, 4, 3, 3, 3, 2], capacity=10, max_slack=0))
    assert (len(pieces), {piece[3] for piece in pieces}) == (6, {0, 1})


def test_splits_remainders_when_padding_would_exceed_max_slack():
    assert (
        len({piece[3] for piece in plan_windows([6] * 10, capacity=10, max_slack=0)})
        == 6
    )
    assert (
        len({piece[3] for piece in plan_windows([6] * 10, capacity=10, max_slack=4)})
        == 10
    )


def test_edge_case_documents_round_trip_through_packed_sequences(spark, plain_ids):
    texts = [*EDGE_CASE_TEXTS, *(generate_text(n, n) for n in range(40)), *["tie"] * 5]
    docs = documents(spark, texts, ids=None, offset=texts, partition=texts).repartition(
        3
    )
    pieces = pack_documents(docs, capacity=96, pool_bytes=1)
    pieces = spark.createDataFrame(pieces.toArrow())
    sequences = collect_by_id(assemble_sequences(pieces, capacity=96, pad_id=7))
    restored = defaultdict(list)
    for doc_id, _, length, _, sequence_id, offset, _ in rows(pieces):
        restored[doc_id] += np.frombuffer(sequences[sequence_id]["ids"], "<u4")[
            offset:
        ][:length].tolist()
    assert restored == {n: [*plain_ids(text), 0] for n, text in enumerate(texts)}
    for sequence in sequences.values():
        n_tokens = sequence["n_tokens"]
        padding = [] if n_tokens.bit_count() == 1 else [7] * (96 - n_tokens)
        assert np.frombuffer(sequence["ids"], "<u4")[n_tokens:].tolist() == padding


def test_packing_handles_duplicate_ids_null_ids_and_empty_input(spark):
    docs = documents(spark, ["a", "a", None], ids=[1, 1, None])
    assert rows(pack_documents(docs), "doc_id", "length") == [(1, 2), (1, 2), (None, 1)]
    assert pack_documents(documents(spark, [])).isEmpty()


def test_packs_sample_documents_contiguously_with_little_padding(spark, plain_ids):
    data_dir = sample_dir("sf0.001")
    sequence_lengths = defaultdict(int)
    doc_lengths = defaultdict(int)
    tokens_by_doc = {
        d["doc_id"]: [*plain_ids(d["text"]), 0]
        for d in read_sample_rows(data_dir, "documents")
    }
    for piece in queries.packed_pieces(spark, data_dir).orderBy("offset").collect():
        tokens = tokens_by_doc[piece.doc_id]
        assert piece.ids_crc32 == zlib.crc32(
            np.array(tokens[piece.start :][: piece.length], "<u4")
        )
        assert (piece.doc_tokens, piece.offset) == (
            len(tokens),
            sequence_lengths[piece.sequence_id],
        )
        sequence_lengths[piece.sequence_id] += piece.length
        doc_lengths[piece.doc_id] += piece.length
    assert doc_lengths == {
        doc_id: len(tokens) for doc_id, tokens in tokens_by_doc.items()
    }
    assert max(sequence_lengths.values()) <= 1024
    assert sum(sequence_lengths.values()) > 0.99 * 1024 * len(sequence_lengths)
