"""Toxicity scoring tests. The insults and their obfuscated forms are synthetic test data."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from flocklens.llm import queries
from flocklens.llm.deobfuscation import is_spelled_out, lattice_arcs
from flocklens.llm.toxicity import fit_toxicity, score_toxicity
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_text,
    read_sample_rows,
)
from tests.support import rows, sample_dir

INSULTS = ["idiot", "loser", "stupid"]
OBFUSCATED_INSULTS = {
    "1d10t": "idiot",
    "l0$3r": "loser",
    "1oser": "loser",
    "s t u p i d": "stupid",
    "l.o.s.e.r": "loser",
    "stuuuuupid": "stupid",
    "st*p!d": "stupid",
    "1 d 1 0 t": "idiot",
    "l*o*s*e*r": "loser",
    "sstuuppid": "stupid",
    "id\u200biot": "idiot",
    "ID-IOOOT": "IDIOT",
}


@pytest.fixture(scope="module")
def model(spark):
    clean = [f"{generate_text(n, 40)} good book" for n in range(200)]
    toxic = [
        f"{generate_text(n, 20)} {INSULTS[n % 3]} {generate_text(-n, 20)}"
        for n in range(200, 290)
    ]
    labels = [(n, int(n >= 200)) for n in range(290)] + [
        (None, 1),
        (3, None),
        (0, 0),
        (999, 1),
    ]
    labels = spark.createDataFrame(labels, "doc_id long, toxic int")
    return fit_toxicity(documents(spark, [*clean, *toxic, None]), labels)


@pytest.mark.parametrize("disguise", OBFUSCATED_INSULTS)
def test_restores_obfuscated_word_and_preserves_surrounding_text(model, disguise):
    assert model.restorer.restore([f"🎈 Kari {disguise}, tomu!"]) == [
        f"🎈 Kari {OBFUSCATED_INSULTS[disguise]}, tomu!"
    ]


def test_preserves_normal_spelling_numbers_and_punctuation(model):
    texts = ["Good book!! 2024, $15 | kari-tomu... 3.14", "", "kari.\nTomu"]
    assert model.restorer.restore(texts) == texts


@settings(deadline=None)
@given(stretch=st.text("io1d0t .", min_size=1, max_size=6))
def test_viterbi_finds_minimum_cost_path(model, stretch):
    restorer, paths = model.restorer, [(" ", "", 0.0)]

    def surprisal(context):
        return restorer.surprise(context[-restorer.order :])

    for character in stretch:
        paths = [
            (
                context + symbol,
                text + output,
                cost + arc_cost + (surprisal(context + symbol) if symbol else 0),
            )
            for context, text, cost in paths
            for symbol, output, arc_cost in lattice_arcs(
                character, context[-1], is_spelled_out(stretch)
            )
        ]
    costs = [(cost + surprisal(context + " "), text) for context, text, cost in paths]
    decoded_cost = min(cost for cost, text in costs if text == restorer.decode(stretch))
    assert decoded_cost == pytest.approx(min(costs)[0])


def test_detects_insults_despite_obfuscation_and_padding(spark, model):
    texts = [
        f"{generate_text(900 + n, 300)} {word} {generate_text(n, 5)}"
        for n, word in enumerate(OBFUSCATED_INSULTS)
    ]
    scored = score_toxicity(
        documents(spark, [*texts, generate_text(7777, 300)]), model
    ).collect()
    flags = [(row.score >= 0.5, row.respelled) for row in scored]
    assert flags == [(True, True)] * len(texts) + [(False, False)]


def test_edge_case_rows_score_as_non_toxic(spark, model):
    texts = [*EDGE_CASE_TEXTS, None]
    docs = documents(spark, texts, [None] * len(texts), score=texts, restored=texts)
    scores = [score for (score,) in rows(score_toxicity(docs, model), "score")]
    assert len(scores) == len(texts) and len(set(scores)) == 1 and 0 < scores[0] < 0.5
    assert score_toxicity(documents(spark, []), model).isEmpty()


def test_near_duplicates_do_not_dominate_feature_selection(spark, frame):
    clean = [generate_text(n, 40) for n in range(100)]
    toxic = [f"{generate_text(n, 40)} idiot" for n in range(100, 130)]
    toxic += [
        f"{generate_text(999, 200)} loser {generate_text(n, 2)}" for n in range(300)
    ]
    labels = frame("doc_id toxic", [(n, int(n >= 100)) for n in range(430)])
    model = fit_toxicity(documents(spark, clean + toxic), labels, max_terms=50)
    assert score_toxicity(documents(spark, ["idiot"]), model).first().score > 0.5


def test_model_fitted_on_empty_data_predicts_non_toxic(spark, frame):
    empty_model = fit_toxicity(documents(spark, []), frame("doc_id toxic", []))
    assert score_toxicity(documents(spark, ["1d10t"]), empty_model).first().score < 0.5


def test_recall_and_false_positive_rate_on_held_out_documents(spark):
    data_dir = sample_dir("sf0.1")
    rows_by_id = collect_by_id(queries.toxicity_scores(spark, data_dir))
    held_out = [
        label
        for label in read_sample_rows(data_dir, "labels")
        if rows_by_id[label["doc_id"]]["held_out"]
    ]
    is_toxic = np.array([label["toxic"] == 1 for label in held_out])
    predicted = np.array(
        [rows_by_id[label["doc_id"]]["predicted"] for label in held_out]
    )
    assert predicted[is_toxic].mean() > 0.9
    assert predicted[~is_toxic].mean() < 0.005
