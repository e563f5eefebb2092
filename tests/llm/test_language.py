import re
from collections import Counter

import numpy as np
import pytest

from flocklens.llm import char_model, queries
from flocklens.llm.char_model import ALPHABET_SIZE
from flocklens.llm.language import fit_languages, identify_language
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_text,
    read_sample_rows,
)
from tests.support import rows, sample_dir


def reference_kneser_ney_probability(texts, ngram):
    """Compute the interpolated Kneser-Ney trigram probability directly from its definition."""
    padded = [
        "  " + "".join(f"{word} " for word in re.findall(r"\w+", t.lower()))
        for t in texts
    ]
    counts = {
        3: Counter(text[i : i + 3] for text in padded for i in range(len(text) - 2))
    }
    for order in (2, 1):
        counts[order] = Counter(longer_ngram[1:] for longer_ngram in counts[order + 1])
    probability = 1 / ALPHABET_SIZE
    for order in (1, 2, 3):
        n1, n2 = (1 + list(counts[order].values()).count(n) for n in (1, 2))
        discount, suffix = n1 / (n1 + 2 * n2), ngram[-order:]
        if context_counts := [
            n for other, n in counts[order].items() if other[:-1] == suffix[:-1]
        ]:
            discounted_count = max(counts[order][suffix] - discount, 0)
            probability = (
                discounted_count + discount * len(context_counts) * probability
            ) / sum(context_counts)
    return probability


def test_probabilities_match_reference_and_sum_to_one_after_pruning(spark):
    texts = ["Kari, kato!  Ka", "", *(generate_text(n, 30) for n in range(3))]
    counts = char_model.count_ngrams(
        documents(spark, texts, label=["x"] * len(texts)), order=3
    )
    unpruned, pruned = (
        char_model.fit_char_models(counts, size)["x"] for size in (10_000, 60)
    )
    ngrams = ["kar", "  k", "a k", "shi", "qqa", "kaq", "ik "]
    probabilities = char_model.ngram_probabilities(
        [unpruned], np.array([[*map(ord, g)] for g in ngrams], np.uint32)
    )
    assert probabilities[0].tolist() == pytest.approx(
        [reference_kneser_ney_probability(texts, g) for g in ngrams]
    )

    assert 0 < len(pruned.weights.keys) <= 60 < len(unpruned.weights.keys)
    continuations = np.array(
        [[ord("k"), ord("a"), last] for last in range(ALPHABET_SIZE)], np.uint32
    )
    assert char_model.ngram_probabilities([unpruned, pruned], continuations).sum(
        axis=1
    ) == pytest.approx([1, 1])


@pytest.fixture(scope="module")
def languages(spark):
    langs = ["north", "south"] * 400
    texts = [generate_text(n, 5 + n % 60, lang) for n, lang in enumerate(langs)]
    return fit_languages(
        documents(spark, [*texts, None, "да"], lang=[*langs, "north", None])
    )


def test_accepts_known_languages_and_rejects_unknown_language(spark, languages):
    langs = ["north", "south", "east"] * 50
    texts = [generate_text(5000 + n, 3 + n, lang) for n, lang in enumerate(langs)]
    predictions = identify_language(
        documents(spark, texts, lang=langs), languages
    ).collect()
    known = [row for row in predictions if row.lang != "east"]
    assert all(row.lang_pred == row.lang and row.score > 0.9 for row in known)
    assert sum(row.rejected for row in known) <= 6
    assert all(
        row.rejected and row.lang_pred in langs[:2]
        for row in predictions
        if row.lang == "east"
    )


def test_edge_case_predictions_are_independent_and_undetermined_without_letters(
    spark, languages
):
    texts = [*EDGE_CASE_TEXTS, "\u0301", *reversed(EDGE_CASE_TEXTS)]
    docs = documents(spark, texts, [None] * len(texts), score=texts).coalesce(1)
    predictions = [
        tuple(row) for row in identify_language(docs, languages).drop("text").collect()
    ]
    assert predictions == predictions[::-1]
    assert [row[1] == "und" for row in predictions[:9]] == [True] * 4 + [False] * 4 + [
        True
    ]
    assert all(0 <= score <= 1 for _, _, score, _, _ in predictions)
    assert identify_language(documents(spark, []), languages).isEmpty()


def test_ties_break_alphabetically_and_empty_training_set_predicts_undetermined(spark):
    docs = documents(spark, ["same"] * 2, lang=["b", "a"])
    tied = identify_language(docs, fit_languages(docs))
    assert rows(tied, "lang_pred", "score") == [("a", 0.5)] * 2
    untrained = identify_language(docs, fit_languages(documents(spark, [], lang=[])))
    assert rows(untrained, "lang_pred", "score") == [("und", 0.0)] * 2


def test_accuracy_on_held_out_sample_documents(spark):
    data_dir = sample_dir("sf0.01")
    predictions = collect_by_id(queries.document_languages(spark, data_dir))
    held_out = [
        d
        for d in read_sample_rows(data_dir, "documents")
        if predictions[d["doc_id"]]["held_out"]
    ]
    assert (
        np.mean([predictions[d["doc_id"]]["lang_pred"] == d["lang"] for d in held_out])
        > 0.98
    )
