import re
from hashlib import sha256
from random import Random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from flocklens.llm import queries
from flocklens.llm.decontamination import find_contamination, remove_contamination
from flocklens.llm.fm_index import NO_SYMBOL, FMIndex
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_text,
    read_sample_rows,
)
from tests.support import rows, sample_dir


def benchmark(spark, items):
    ids = [item_id for item_id, _ in items]
    texts = [text for _, text in items]
    return documents(spark, texts, ids).toDF("item_id", "text")


def words_of(text):
    return tuple(
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    )


def brute_force_contamination(texts, items, window):
    """Yield (word count, matched word count, item IDs) for each text by checking every position."""
    ids_by_ngram = {}
    for item_id, text in items:
        words = words_of(text)
        for start in range(max(len(words) - window + 1, min(len(words), 1))):
            ids_by_ngram.setdefault(words[start : start + window], set()).add(
                str(item_id)
            )
    ngram_sizes = set(map(len, ids_by_ngram))
    for words in map(words_of, texts):
        matched_positions, matched_ids = set(), set()
        for size in ngram_sizes:
            for start in range(len(words) - size + 1):
                if item_ids := ids_by_ngram.get(words[start : start + size]):
                    matched_positions.update(range(start, start + size))
                    matched_ids |= item_ids
        yield len(words), len(matched_positions), sorted(matched_ids)


@given(
    st.lists(st.integers(0, 5), min_size=1, max_size=200), st.integers(1, 9), st.data()
)
def test_fm_index_finds_all_occurrences(symbols, sample_rate, data):
    text = (np.unique(symbols, return_inverse=True)[1] + 1).tolist()
    pattern_strategy = st.lists(st.sampled_from(text), min_size=1, max_size=3)
    patterns = data.draw(st.lists(pattern_strategy, min_size=1, max_size=5))
    padded = np.array([[*p, *[NO_SYMBOL] * (3 - len(p))] for p in patterns])
    assert sorted(
        zip(*FMIndex(np.array(text), sample_rate).find(padded), strict=True)
    ) == [
        (n, i)
        for n, p in enumerate(patterns)
        for i in range(len(text))
        if text[i:][: len(p)] == p
    ]


@pytest.mark.parametrize("layout", [{}, {"shard_bytes": 100, "block_bytes": 40}])
def test_contamination_matches_brute_force_across_shard_and_block_sizes(spark, layout):
    rng = Random(2)

    def make_random_text(size):
        return "".join(rng.choices(["a ", "B, ", "b-", "É ", "é\n", "7 "], k=size))

    texts = [
        *EDGE_CASE_TEXTS,
        *(make_random_text(rng.randint(0, 40)) for _ in range(60)),
    ]
    items = [
        (n + 8, make_random_text(size)) for n, size in enumerate([2, 3, 4, 6, 9, 9])
    ]
    items += [items[0], (2, "W0é"), (3, None), (4, "..."), (8, "日本語")]
    result = find_contamination(
        documents(spark, texts), benchmark(spark, items), 4, **layout
    )
    result = sorted(collect_by_id(result).items())
    assert [(r["n_words"], r["n_hit"], r["item_ids"]) for _, r in result] == [
        *brute_force_contamination(texts, items, 4)
    ]


def test_sample_contamination_matches_brute_force(spark):
    data_dir = sample_dir("sf0.01")
    docs = read_sample_rows(data_dir, "documents")
    items = [r.values() for r in read_sample_rows(data_dir, "benchmark")]
    result = collect_by_id(
        queries.benchmark_contamination(spark, data_dir).drop("spans")
    )
    for doc, (n_words, n_hit, ids) in zip(
        docs,
        brute_force_contamination([d["text"] for d in docs], items, 10),
        strict=True,
    ):
        digest = sha256(",".join(ids).encode()).hexdigest()
        assert [*result[doc["doc_id"]].values()][1:] == [
            n_words,
            n_hit,
            len(ids),
            digest,
            n_hit > 0,
        ]
    assert any(row["contaminated"] for row in result.values())


def test_removes_only_contaminated_words_and_preserves_other_columns(spark):
    item = generate_text(1, 14)
    words = item.split()
    texts = [
        f"Ça 🎈: {item.upper()}! Fin.",
        " ".join(words[:7]),
        " ".join(words[7:]),
        None,
        item,
    ]
    ids = [0, 1, 2, None, 4, 4]
    docs = documents(spark, [*texts, item], ids, spans="abcdee", document="uvwxyy")
    assert rows(remove_contamination(docs, benchmark(spark, [(None, item)]))) == [
        (0, "Ça 🎈: Fin.", "a", "u"),
        (1, texts[1], "b", "v"),
        (2, texts[2], "c", "w"),
        *[(4, "", "e", "y")] * 2,
        (None, None, "d", "x"),
    ]


def test_removes_many_spans_from_one_document(spark):
    docs = documents(spark, ["\ufeff🎈 cut " * 50_000])
    cleaned = remove_contamination(docs, benchmark(spark, [(1, "cut")]))
    assert cleaned.first().text == "\ufeff🎈 " * 50_000


def test_handles_empty_corpus_or_benchmark(spark):
    assert find_contamination(
        documents(spark, []), benchmark(spark, [(1, "a")])
    ).isEmpty()
    result = find_contamination(
        documents(spark, ["a b"], n_hit="x"), benchmark(spark, [])
    )
    assert rows(result, "n_words", "n_hit") == [(2, 0)]
