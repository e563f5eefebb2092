from collections import Counter
from itertools import product
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from flocklens.llm import passages, queries, screening
from flocklens.llm.anchors import unpack_records
from flocklens.llm.chaining import Aligner, Match, chain_scores, chains, merge_anchors
from flocklens.llm.gapped_seeds import SeedShape, gapped_matches
from flocklens.llm.passages import (
    PassageSettings,
    _align_passages,
    _chains_with_excerpts,
    remove_repeated_passages,
)
from flocklens.llm.texts import SpanHasher, sort_order
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_text,
    read_sample_rows,
)
from tests.support import rows, sample_dir


@given(
    st.lists(
        st.tuples(st.integers(0, 90), st.integers(0, 90), st.integers(1, 9)),
        max_size=25,
    )
)
def test_chain_scores_match_quadratic_recurrence(anchors):
    runs, expected = merge_anchors(anchors), []
    for run in runs:
        gains = (
            score - (run.start - other.end + run.source_start - other.source_end) / 8
            for other, score in zip(runs, expected, strict=False)
            if other.end <= run.start and other.source_end <= run.source_start
        )
        expected.append(run.size + max([0, *gains]))
    assert chain_scores(runs)[0] == pytest.approx(expected)
    assert sorted(run for chain in chains(runs, max_gap=20) for run in chain) == runs


def test_alignment_counts_edits_in_gaps_and_extensions():
    source = list(range(100))
    words = [
        -1,
        -2,
        *source[10:20],
        -3,
        *source[21:50],
        *source[52:70],
        -4,
        *source[70:80],
        -5,
    ]
    chain = [Match(22, 30, 30, 38), Match(45, 53, 55, 63)]
    assert list(Aligner(words, source, 0.8, 100).align(chain)) == [
        Match(2, 71, 10, 80, edits=4)
    ]


def test_deduplicates_exact_and_fuzzy_passages_keeping_first_occurrence(
    spark, as_if_large
):
    words = generate_text(0, 120).split()
    fuzzy = [
        f"other{n}" if n % 20 == 10 else word for n, word in enumerate(words) if n != 60
    ]
    variants = [
        words,
        [word.upper() for word in words],
        fuzzy,
        words[30:80],
        words[30:79],
    ]
    variants += [words[::-1], words[70:] + ["é"] * 30 + words[:55]]
    texts = [
        f"Ça{n} {generate_text(n + 1, 70)} {' '.join(variant)} fin{n}"
        for n, variant in enumerate(variants)
    ]
    result = collect_by_id(remove_repeated_passages(documents(spark, texts)))

    assert [result[n]["n_removed"] for n in range(7)] == [0, 120, 119, 50, 0, 0, 105]
    assert all(result[n]["text"] == texts[n] for n in (0, 4, 5))
    assert all(
        result[n]["text"] == f"Ça{n} {generate_text(n + 1, 70)} fin{n}"
        for n in (1, 2, 3)
    )
    (passage,) = result[2]["passages"]
    assert list(passage.values()) == [71, 119, 0, 71, pytest.approx(1 - 7 / 119.5)]


def apply_edits(words, edits):
    """Apply substitutions, insertions and deletions by word position and return the edited text."""
    templates = {
        "swap": "new{n}",
        "insert": "new{n} {word}",
        "drop": "",
        None: "{word}",
    }
    return " ".join(
        templates[edits.get(n)].format(n=n, word=word) for n, word in enumerate(words)
    )


def test_detects_short_fuzzy_passages_regardless_of_edit_positions(spark, as_if_large):
    rng, cases = Random(1), []
    for size, percent in product((50, 60, 100), (10, 15, 20)):
        n_edits = size * percent // 100
        layouts = [
            range(2, size - 1, size // n_edits)[:n_edits],
            range(20, 20 + n_edits),
        ]
        layouts += [rng.sample(range(1, size - 1), n_edits) for _ in range(20)]
        edit_types = ["swap", "insert"] + ["drop"] * (size - n_edits >= 50)
        cases += [(size, dict.fromkeys(positions, "swap")) for positions in layouts]
        cases += [
            (size, {n: rng.choice(edit_types) for n in positions})
            for positions in layouts
        ]
    texts = []
    for n, (size, edits) in enumerate(cases):
        words = generate_text(n, size).split()
        texts.append(
            f"{generate_text(n, 30, 'south')} {' '.join(words)} {generate_text(n + 999, 9, 'south')}"
        )
        texts.append(
            f"{generate_text(n, n % 9, 'east')} {apply_edits(words, edits)} {generate_text(n, n % 4, 'east')}"
        )
    result = collect_by_id(remove_repeated_passages(documents(spark, texts)))

    assert sum(result[n]["n_removed"] >= 50 for n in range(1, len(texts), 2)) == len(
        cases
    )
    assert all(result[n]["text"] == texts[n] for n in range(0, len(texts), 2))
    passages = [
        (n, passage) for n, row in result.items() for passage in row["passages"]
    ]
    assert all(p["source_id"] == n - 1 and p["identity"] >= 0.8 for n, p in passages)


def test_detects_fuzzy_passage_despite_earlier_phrases_and_many_duplicates(spark):
    words = generate_text(0, 50).split()
    phrases = " ".join(
        f"{' '.join(words[n : n + 4])} {generate_text(n, 9, 'east')}" for n in range(47)
    )
    edits = dict.fromkeys(range(2, 50, 5), "swap")
    below_threshold = apply_edits(words, edits | {25: "swap"}).replace("new", "other")
    texts = [
        phrases,
        " ".join(words),
        *[apply_edits(words, edits)] * 5,
        below_threshold,
    ]
    result = remove_repeated_passages(documents(spark, texts).coalesce(1))
    assert [n for _, n in rows(result, "doc_id", "n_removed")] == [0, 0, *[50] * 5, 0]


def test_detects_passages_whose_fragments_all_appear_in_earlier_documents(spark):
    texts = []
    for words in [
        *(generate_text(seed, 50).split() for seed in range(8)),
        ["la"] * 50,
        ["a", "b"] * 25,
    ]:
        texts += [" ".join(words[start : start + 40]) for start in (0, 10)]
        texts += [f"x{n} {' '.join(words)} y{n}" for n in (len(texts), len(texts) + 1)]
    result = rows(
        remove_repeated_passages(documents(spark, texts)), "doc_id", "n_removed"
    )
    assert [n_removed for _, n_removed in result] == [0, 0, 0, 50] * 10


def test_detects_duplicate_spanning_two_removed_passages(spark):
    left = generate_text(1, 60).split()
    right = generate_text(2, 60, "south").split()
    word_lists = [
        left,
        right,
        left[-22:] + right[:22],
        left + right,
        left[-40:] + right[:40],
    ]
    result = collect_by_id(
        remove_repeated_passages(
            documents(spark, [" ".join(words) for words in word_lists])
        )
    )
    assert [result[n]["n_removed"] for n in range(5)] == [0, 0, 0, 120, 80]
    assert [list(passage.values()) for passage in result[4]["passages"]] == [
        [0, 80, 3, 20, 1.0]
    ]


def test_frequent_passage_yields_one_match_per_document(spark):
    texts = [f"a{n} {generate_text(0, 60)} z{n}" for n in range(1500)]
    result = remove_repeated_passages(documents(spark, texts)).collect()
    assert Counter(p.source_id for row in result for p in row.passages) == {0: 1499}


def get_aligned_passages(spark, source, text):
    """Return the passages found by aligning ``text`` against one earlier ``source`` document."""
    settings = PassageSettings()
    candidates = _chains_with_excerpts(
        documents(spark, [source, text]), settings
    ).toArrow()["work"]
    return _align_passages(pa.array([text]), candidates.combine_chunks(), settings)[0][
        0
    ]


def test_periodic_text_yields_single_passage(spark):
    phrase = generate_text(0, 10) + " "
    assert get_aligned_passages(spark, phrase * 8, phrase * 200) == [
        (0, 2000, 0, 0, 1.0)
    ]


def test_skips_alignment_for_repeated_word_runs_below_min_length(spark, monkeypatch):
    align_calls, original_align = [], Aligner.align
    monkeypatch.setattr(
        Aligner,
        "align",
        lambda *args: align_calls.append(args) or original_align(*args),
    )
    for source_run, run in (35, 500), (500, 45):
        source = "la " * source_run + generate_text(0, 60)
        text = "la " * run + generate_text(0, 60, "south")
        assert get_aligned_passages(spark, source, text) == []
    assert not align_calls


def test_gapped_matches_pack_all_anchors_of_duplicates_into_few_rows(spark):
    docs = documents(spark, [" ".join(f"w{n}" for n in range(100))] * 300).coalesce(1)
    result = gapped_matches(docs, SeedShape.unavoidable(50, 0.8), 30_000).toArrow()
    expected = [(doc_id, 0, n, 4, n) for doc_id in range(1, 300) for n in range(97)]
    assert len(result) < len(expected) / 50
    assert sorted(unpack_records(result["anchors"]).tolist()) == expected


@given(
    st.lists(
        st.tuples(
            st.integers(-2, 2), st.integers(-(2**63), 2**63 - 1), st.integers(0, 9)
        )
    )
)
def test_sort_order_matches_stable_sort(entries):
    entries = [*entries, *((a, b, 5) for a, b, _ in entries)]
    keys = np.array(entries, np.int64).reshape(-1, 3).T
    assert sort_order(*keys).tolist() == sorted(
        range(len(entries)), key=entries.__getitem__
    )


@pytest.mark.parametrize("count", [0, 3, 4, 1000, 700_000])
def test_window_hash_is_position_independent(count):
    symbols = np.arange(count, dtype=np.uint64) % 7
    starts = np.arange(7)
    expected = SpanHasher(np.arange(10, dtype=np.uint8) % 7)(starts, starts + 4)
    assert np.array_equal(SpanHasher(symbols).windows(4), expected[symbols[:-3]])


def test_does_not_fetch_excerpts_for_short_shared_phrases(spark):
    phrases = [generate_text(n, 7 + n % 9, "east") for n in range(30)]
    texts = [
        f"{generate_text(n, 80)} {phrases[n % 30]} {generate_text(n, 80, 'south')}"
        for n in range(60)
    ]
    candidates = _chains_with_excerpts(
        documents(spark, [*texts, texts[0]]), PassageSettings()
    )
    fetched = {
        (r.doc_id, e.source_id) for r in candidates.collect() for e in r.work if e.words
    }
    assert fetched == {(60, 0)}


def test_sharded_screening_keeps_passages_at_block_boundaries(spark, monkeypatch):
    monkeypatch.setattr(screening, "_LEAST_SHARE_BYTES", 1)
    rng = Random(2)
    offsets = [0, 1990, 2047, 2048, 2100, 4950]
    source = bytes(rng.choices(range(1, 128), k=5000))
    texts, anchors = [(0, source)], []
    for n, offset in enumerate(offsets, 1):
        target = bytearray(rng.choices(range(128, 256), k=5000))
        for k in (k for k in range(50) if k % 5 != 2):
            target[offset + k] = source[offsets[-n] + k]
        texts.append((n, bytes(target)))
        anchors += [(n, 0, offset + k, offsets[-n] + k, 4) for k in (3, 43)]
        anchors.append((n, 0, offset, 3000, 4))
    shards = screening.screen_chains(
        spark.createDataFrame(
            anchors, "doc_id source_id position source_position span".split()
        ),
        spark.createDataFrame(texts, "doc_id long, letters binary"),
        min_words=50,
        min_identity=0.8,
        reach=100,
        share_bytes=3000,
    )
    first, second = map(rows, shards)
    assert sorted(first + second) == sorted((*row, row[3] != 3000) for row in anchors)


def test_handles_edge_case_rows(spark):
    texts = [*EDGE_CASE_TEXTS, "la " * 400, generate_text(1, 60)]
    ids = [*range(len(texts)), *range(50, 49 + len(texts)), None, 9]
    docs = documents(spark, [*texts, *texts, texts[-1]], ids, work=["x"] * len(ids))
    expected_texts = [*texts, *texts[:7], "", "", texts[-1], texts[-1]]
    result = rows(remove_repeated_passages(docs), "doc_id", "text")
    assert Counter(result) == Counter(zip(ids, expected_texts, strict=True))
    assert remove_repeated_passages(documents(spark, [])).isEmpty()


def test_joins_do_not_shuffle_document_text(spark, as_if_large, monkeypatch):
    phase_dfs = []
    original_end_phase = passages.end_phase
    monkeypatch.setattr(
        passages, "end_phase", lambda df: phase_dfs.append(df) or original_end_phase(df)
    )
    tables_before = spark.catalog.listTables()
    phase_dfs.append(
        remove_repeated_passages(documents(spark, [generate_text(0, 60)] * 2))
    )
    assert rows(phase_dfs[-1], "doc_id", "n_removed") == [(0, 0), (1, 60)]
    assert spark.catalog.listTables() == tables_before

    def iter_shuffled_columns(plan):
        if plan.nodeName() == "Exchange":
            yield from plan.schema().fieldNames()
        for n in range(plan.children().size()):
            yield from iter_shuffled_columns(plan.children().apply(n))

    plans = [df._jdf.queryExecution().executedPlan().initialPlan() for df in phase_dfs]
    shuffled = {name for plan in plans for name in iter_shuffled_columns(plan)}
    assert "doc_id" in shuffled and not shuffled & {"text", "work"}


def test_rows_with_duplicate_or_null_ids_are_handled_independently(spark, as_if_large):
    duplicate = generate_text(0, 60)
    unique = generate_text(1, 70, "south")
    input_rows = [
        (0, duplicate),
        (1, duplicate),
        (1, duplicate),
        (1, f"é {duplicate} z"),
        (1, unique),
        (1, None),
        (2, ""),
    ]
    input_rows += [(None, duplicate), (None, duplicate), (None, None)]
    ids, texts = map(list, zip(*input_rows, strict=True))
    result = rows(
        remove_repeated_passages(documents(spark, texts, ids)), "doc_id", "text"
    )
    assert Counter(result) == Counter(
        [input_rows[0], (1, ""), (1, ""), (1, "é z"), *input_rows[4:]]
    )


def test_removes_duplicate_fifty_word_spans_from_sample_documents(spark):
    data_dir = sample_dir("sf0.01")
    first_doc_by_hash = {}
    result = collect_by_id(queries.repeated_passages(spark, data_dir))
    for doc_id, text in sorted(
        (d["doc_id"], d["text"]) for d in read_sample_rows(data_dir, "documents")
    ):
        words, row, repeated_positions = (
            tuple(text.encode().lower().split()),
            result[doc_id],
            {},
        )
        for size in (8, 50):
            starts = range(len(words) - size + 1)
            first_doc_ids = [
                first_doc_by_hash.setdefault(hash(words[i : i + size]), doc_id)
                for i in starts
            ]
            repeated_positions[size] = {
                i + k for i in starts if first_doc_ids[i] < doc_id for k in range(size)
            }
        assert row["n_removed"] >= len(repeated_positions[50])
        assert len(row["text"].encode().split()) == len(words) - row["n_removed"]
        assert repeated_positions[8] or row["text"] == text
    assert any(row["has_repeats"] for row in result.values())
