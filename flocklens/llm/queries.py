"""Queries that run each corpus operator with its production settings on a data directory.

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality,
toxic), ``benchmark`` (item_id, text) and ``pages`` (page_id, url, html).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flocklens.llm.decontamination import find_contamination
from flocklens.llm.identifiers import IDENTIFIER_KINDS
from flocklens.llm.language import fit_languages, identify_language
from flocklens.llm.packing import pack_documents
from flocklens.llm.page_differencing import extract_main_text
from flocklens.llm.passages import remove_repeated_passages
from flocklens.llm.repetition import apply_repetition_rules
from flocklens.llm.sanitisation import sanitise
from flocklens.llm.simhash import near_duplicate_groups
from flocklens.llm.toxicity import fit_toxicity, score_toxicity
from flocklens.llm.url_templates import ALLOW, BLOCK, Rule, filter_urls, extract_host
from flocklens.operators.skew import estimate_size_bytes

URL_RULES = (
    Rule(ALLOW, "org", "/"),
    Rule(BLOCK, "example.org", "/es/"),
    Rule(BLOCK, "example.org", "/en/1"),
    Rule(ALLOW, "com", "/fr/"),
    Rule(BLOCK, "com", "/de/"),
)
# Hostname keywords that commonly indicate gambling, drugs, pornography or advertising.
SPAM_WORDS = "ads bets betting casino pills poker porn viagra xxx".split()
_SMALL_BYTES_PER_CORE = 4 << 20
_TASK_BYTES = 1 << 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def repartition_small_table(df: DataFrame) -> DataFrame:
    """Repartition a table that is too small to get one file split per core."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    size_bytes = estimate_size_bytes(df)
    if not 2 * _TASK_BYTES <= size_bytes <= cores * _SMALL_BYTES_PER_CORE:
        return df
    return df.repartition(min(cores, size_bytes // _TASK_BYTES))


def _read_documents(spark: SparkSession, data_dir: str, *extra_cols: str) -> DataFrame:
    return repartition_small_table(read_table(spark, data_dir, "documents")).select(
        "doc_id", "text", *extra_cols
    )


def fold(n_folds: int) -> Column:
    """Assign each ``doc_id`` a deterministic fold in ``[0, n_folds)`` for holdout splits."""
    return F.crc32(F.col("doc_id").cast("string")) % n_folds


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training labels, holding out the first of five folds for evaluation."""
    return read_table(spark, data_dir, "labels").filter(fold(5) != 0)


def _digest(strings: Column | str) -> Column:
    return F.sha2(F.array_join(strings, ","), 256)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences and return each chunk's position and checksum."""
    return pack_documents(_read_documents(spark, data_dir)).select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def repetition_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return word, symbol and repetition counts per document, with the quality filter result."""
    return apply_repetition_rules(_read_documents(spark, data_dir)).drop("text")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document's benchmark overlap: matched words, items and spans."""
    benchmark = read_table(spark, data_dir, "benchmark")
    return find_contamination(_read_documents(spark, data_dir), benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        _digest("item_ids").alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        "spans",
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the spans of each document's PII and of the terms that could disclose it."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column | str) -> Column:
        return F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )

    return sanitise(_read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in IDENTIFIER_KINDS
        ),
        _digest(format_spans(filter_spans(*IDENTIFIER_KINDS))).alias("base_sha256"),
        F.array_join(format_spans("spans"), ",").alias("spans"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding the 25% marked ``held_out`` from training."""
    docs = _read_documents(spark, data_dir, "lang").withColumn("held_out", fold(4) == 2)
    models = fit_languages(docs.filter("NOT held_out"))
    return identify_language(docs.drop("lang"), models).drop("text")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, training without labels for the 20% marked ``held_out``."""
    docs = _read_documents(spark, data_dir)
    model = fit_toxicity(docs, training_labels(spark, data_dir))
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return score_toxicity(docs, model).select(
        "doc_id", (fold(5) == 0).alias("held_out"), "score", predicted, "respelled"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the lowest id in its near-duplicate group."""
    groups = near_duplicate_groups(_read_documents(spark, data_dir))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by rule, falling back to labelled pages with the same path template.

    The input is unlabelled, so weak labels are derived from hostname spam keywords and the rules.
    """
    is_spam = F.arrays_overlap(
        F.split(extract_host(F.col("url")), "[.-]"), F.lit(SPAM_WORDS)
    )
    return filter_urls(
        read_table(spark, data_dir, "pages"), URL_RULES, F.when(is_spam, True)
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate passages from each document and list the documents they first occur in."""
    return remove_repeated_passages(_read_documents(spark, data_dir)).select(
        "doc_id",
        "text",
        "n_words",
        "n_removed",
        (F.col("n_removed") > 0).alias("has_repeats"),
        F.array_sort(F.array_distinct("passages.source_id")).alias("source_doc_ids"),
        "spans",
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    extracted = extract_main_text(
        repartition_small_table(read_table(spark, data_dir, "pages"))
    )
    n_chars = F.length("text").cast("long").alias("n_chars")
    return extracted.select("page_id", "url", "text", n_chars, "n_shared_lines")
