"""From raw documents to packed training sequences.

Each stage takes (spark, docs, sf_dir), where ``docs`` is the previous stage's output and ``sf_dir``
contains the ``documents``, ``labels`` and ``benchmark`` tables. Every stage except the last
preserves its input columns, whatever their names, and recomputes ``n_chars`` for modified texts.

Null and empty texts are treated as having no words, and nulls in other columns pass through. Long
texts are not truncated. Identical rows are deduplicated. Empty input produces empty output.

    spark-submit corpus_pipeline.py DATA OUTPUT
"""

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flocklens.llm.decontamination import remove_contamination
from flocklens.llm.packing import pack_documents
from flocklens.llm.queries import read_table, repartition_small_table, training_labels
from flocklens.llm.sanitisation import sanitise
from flocklens.llm.simhash import drop_near_duplicates
from flocklens.llm.toxicity import fit_toxicity, score_toxicity
from flocklens.session import get_spark
from flocklens.sources.scratch import end_phase


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a toxicity model on the labelled data and keep documents that score below 0.5."""
    model = fit_toxicity(
        read_table(spark, sf_dir, "documents"), training_labels(spark, sf_dir)
    )
    return (
        score_toxicity(_with_row_struct(docs), model)
        .filter("score < 0.5")
        .select("row.*")
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of SimHash near duplicates."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def cut_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Decontaminate documents by removing passages that match the benchmark."""
    benchmark = read_table(spark, sf_dir, "benchmark")
    return _apply_text_operator(docs, lambda df: remove_contamination(df, benchmark))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask PII and the terms that reveal it."""
    return _apply_text_operator(docs, sanitise)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and pack their chunks into sequences of 1,024 tokens."""
    return pack_documents(docs).withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_dedup", keep_one_per_group),
    ("decontamination", cut_benchmark_text),
    ("pii", mask_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each result as Parquet to the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = end_phase(stage(spark, repartition_small_table(docs), sf_dir))
    return docs


def _with_row_struct(docs: DataFrame) -> DataFrame:
    """Nest the original row in a struct to avoid name collisions with columns an operator adds."""
    return docs.select("doc_id", "text", F.struct("*").alias("row"))


def _apply_text_operator(
    docs: DataFrame, operator: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    metadata = F.struct("*").withField("text", F.lit("")).alias("row")
    result = operator(
        docs.select("doc_id", "text", F.xxhash64("text").alias("old_text"), metadata)
    )
    row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        is_changed = F.xxhash64("text") != F.col("old_text")
        row = row.withField(
            "n_chars", F.when(is_changed, F.length("text")).otherwise(row.n_chars)
        )
    return result.select(row.alias("row")).select("row.*")


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data", help="folder with documents, labels and benchmark as Parquet"
    )
    parser.add_argument("output", help="new folder for the packed pieces")
    arguments = parser.parse_args()
    run(get_spark(), arguments.data).write.parquet(arguments.output)
