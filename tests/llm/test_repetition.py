from os.path import commonprefix
from random import Random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from flocklens.llm import queries
from flocklens.llm.queries_sql import BASE_REPETITION_COUNTS
from flocklens.llm.repetition import RepetitionLimits, apply_repetition_rules
from flocklens.llm.suffixes import SuffixArray
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    query_duckdb,
    collect_by_id,
    documents,
    generate_text,
)
from tests.support import assert_same_rows, rows, sample_dir


@given(st.lists(st.integers(1, 3), max_size=60), st.sampled_from([1, 2**61]))
def test_suffix_array_and_lcp_match_naive_sort(symbols, scale):
    text = [symbol * scale for symbol in [*symbols, 0]]
    order = sorted(range(len(text)), key=lambda i: text[i:])
    suffixes = SuffixArray(np.array(text))
    lcp = [len(commonprefix([text[a:], text[b:]])) for a, b in zip(order, order[1:])]
    assert (suffixes.order.tolist(), suffixes.common_prefixes().tolist()) == (
        order,
        lcp,
    )


def test_repeat_metrics_match_brute_force(spark):
    rng = Random(1)
    texts = [rng.choices(["a", "éé", "ccc"], k=rng.randint(0, 50)) for _ in range(60)]
    docs = documents(spark, [" ".join(words) for words in texts])
    metrics = collect_by_id(
        apply_repetition_rules(docs, RepetitionLimits(min_repeat=4))
    )
    for doc_id, words in enumerate(texts):
        positions = range(len(words))
        prefixes = [
            [commonprefix([words[i:], words[j:]]) for j in positions if j != i]
            for i in positions
        ]
        ends = [i + max(map(len, prefixes[i]), default=0) for i in positions]
        spans = [
            (i, ends[i])
            for i in positions
            if ends[i] - i >= 4 and ends[i] > max([0, *ends[:i]])
        ]
        repeated_text = "".join(
            words[i] for i in positions if any(a <= i < b for a, b in spans)
        )
        row = metrics[doc_id]
        assert row["longest_repeat"] == max((ends[i] - i for i in positions), default=0)
        assert row["n_maximal_repeats"] == len(spans)
        assert row["repeat_fraction"] == pytest.approx(
            len(repeated_text) / max(1, row["word_chars"])
        )


def test_base_counts_match_sql_on_sample_and_edge_case_texts(spark):
    data_dir = sample_dir("sf0.01")
    sample_docs = queries.read_table(spark, data_dir, "documents")
    expected = query_duckdb(BASE_REPETITION_COUNTS, documents=sample_docs)
    actual = queries.repetition_quality(spark, data_dir)
    assert_same_rows(actual.select(expected.column_names), expected)

    multiline_text = "a\n \n \na\na \n#<é>\r\n#<é>\r\n"
    docs = documents(spark, [*EDGE_CASE_TEXTS, multiline_text, "x x x x", "x x x"])
    expected = query_duckdb(BASE_REPETITION_COUNTS, documents=docs)
    assert_same_rows(
        apply_repetition_rules(docs).select(expected.column_names), expected
    )


def test_each_limit_rejects_documents_that_pass_base_rules(spark):
    def text_with_repeat(repeat_length, gap_length):
        return f"{generate_text(1, repeat_length)} {generate_text(2, gap_length)} {generate_text(1, repeat_length)}"

    texts = [
        generate_text(3, 50),
        text_with_repeat(20, 60),
        text_with_repeat(201, 3000),
        text_with_repeat(200, 3000),
        generate_text(3, 49),
    ]
    actual = rows(
        apply_repetition_rules(documents(spark, texts)), "doc_id", "base_failed", "kept"
    )
    assert [failed for _, failed, _ in actual] == [False] * 4 + [True]
    assert [kept for _, _, kept in actual] == [True, False, False, True, False]


def test_duplicates_are_evaluated_independently_and_conflicting_columns_are_replaced(
    spark,
):
    docs = documents(
        spark, [generate_text(1, 60)] * 3, [1, 1, None], kept="abc", **{"a.b": "xyz"}
    )
    assert rows(apply_repetition_rules(docs), "doc_id", "a.b", "kept") == [
        (1, "x", True),
        (1, "y", True),
        (None, "z", True),
    ]
    assert apply_repetition_rules(documents(spark, [])).isEmpty()
