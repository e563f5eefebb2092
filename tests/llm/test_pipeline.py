"""Tests for the corpus pipeline. The toxic text and email address are synthetic."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_id, documents, generate_text
from tests.support import rows

BENCHMARK_ITEM = generate_text(1000, 15)
TEXTS = [
    generate_text(0, 80),
    generate_text(0, 80).upper(),
    f"{generate_text(2, 30)} {BENCHMARK_ITEM} {generate_text(-3, 30)}",
    f"{generate_text(3, 30)} someone@example.com",
    f"{generate_text(4, 30)} 1d10t",
    *(f"{generate_text(n, 30)} idiot" for n in range(5, 40)),
    *(generate_text(n, 30) for n in range(40, 120)),
]
EXPECTED_CLEANED_TEXTS = {
    0: TEXTS[0],
    2: f"{generate_text(2, 30)} {generate_text(-3, 30)}",
    3: f"{generate_text(3, 30)} [email]",
    **{n: TEXTS[n] for n in range(40, 120)},
}


def with_metadata(docs):
    return docs.withColumns(
        {"lang": F.lit(None).cast("string"), "n_chars": F.length("text")}
    )


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    with_metadata(documents(spark, TEXTS)).write.parquet(f"{path}/documents.parquet")
    documents(spark, [BENCHMARK_ITEM]).toDF("item_id", "text").write.parquet(
        f"{path}/benchmark.parquet"
    )
    labels = spark.range(5, 120).selectExpr("id AS doc_id", "int(id < 40) AS toxic")
    labels.write.parquet(f"{path}/labels.parquet")
    return path


def test_packed_tokens_decode_to_cleaned_documents(spark, folder):
    tokenizer = Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")
    tokens_by_doc = {}
    for doc_id, _, ids in rows(
        corpus_pipeline.run(spark, folder), "doc_id", "start", "ids"
    ):
        tokens_by_doc.setdefault(doc_id, []).extend(np.frombuffer(ids, "<u4").tolist())
    assert {
        doc_id: tokenizer.decode(ids[:-1]) for doc_id, ids in tokens_by_doc.items()
    } == EXPECTED_CLEANED_TEXTS


def test_stages_preserve_edge_case_rows_and_columns_with_conflicting_names(
    spark, folder, tmp_path
):
    texts = [*TEXTS, TEXTS[50], generate_text(999, 9), *EDGE_CASE_TEXTS]
    ids = [*range(120), 50, None, *range(200, 200 + len(EDGE_CASE_TEXTS))]
    extra_columns = "score row spans rank fingerprint label old_text".split()
    docs = with_metadata(
        documents(spark, texts, ids, **{n: [n] * len(ids) for n in extra_columns})
    )
    expected_dtypes = docs.dtypes
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs, folder).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        assert docs.dtypes == expected_dtypes

    # The null, empty and whitespace-only texts count as duplicates, so only the first is kept.
    edge_cases = {
        200 + n: text for n, text in enumerate(EDGE_CASE_TEXTS) if n not in (1, 2)
    }
    expected = {**EXPECTED_CLEANED_TEXTS, **edge_cases, None: generate_text(999, 9)}
    assert {
        doc_id: row["text"] for doc_id, row in collect_by_id(docs).items()
    } == expected
    unchanged_predicate = " AND ".join(f"`{name}` = '{name}'" for name in extra_columns)
    assert docs.filter(
        f"n_chars <=> length(text) AND {unchanged_predicate}"
    ).count() == len(expected)
    assert set(collect_by_id(corpus_pipeline.pack(spark, docs, folder))) == set(
        expected
    )


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_empty_input_produces_empty_output(spark, folder, name, stage):
    assert stage(spark, with_metadata(documents(spark, [])), folder).isEmpty()
