"""Redaction of PII and the terms from which it could be inferred (Sánchez and Batet, 2016).

A protected entity c has information content IC(c) = -log P(c), of which a term t discloses
PMI(c; t) = log(P(c | t) / P(c)), with probabilities estimated over all documents. Masking an
address is not enough if a name that only co-occurs with it remains. In documents containing an
entity, a high-disclosure term is therefore generalised to its stem, or removed if the stem also
discloses too much.
"""

import math
import re
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flocklens.llm.batches import (
    annotate,
    combine_counts,
    map_slices,
    normalize_text_column,
)
from flocklens.llm.identifiers import PREFILTER_PATTERN, find_identifiers
from flocklens.llm.texts import SPACE, Runs, SpanHasher, Tally, Texts
from flocklens.operators.skew import balanced_join
from flocklens.sources.scratch import materialize

_STEM_LENGTH = 3
_SPANS_SCHEMA = "spans array<struct<kind:string,start:int,end:int>>"


def sanitise(
    docs: DataFrame,
    protected: Sequence[str] = (),
    max_disclosure: float = 0.9,
    min_texts: int = 3,
    max_chance: float = 1e-4,
) -> DataFrame:
    """Redact ``text`` and add ``spans``, the redacted ranges of the original text.

    Entities are matches from ``identifiers`` and the ``protected`` phrases; each is replaced by
    its kind, e.g. ``[email]``. A term is risky for an entity if it discloses more than the fraction
    ``max_disclosure`` of its information, they co-occur in at least ``min_texts`` distinct texts,
    and the probability of chance co-occurrence is below ``max_chance``. Risky terms become ``Ste*``
    (kind ``generalised``) or ``[removed]``. Spans are in code points, ordered by kind, then start.

    Texts without entities, including null and empty ones, are unchanged and have no spans. Texts
    are never truncated. Duplicate rows are preserved but count as one distinct text. Null ids and
    other columns pass through, except that ``spans`` is replaced. Empty input gives empty output.
    """
    phrases = "|".join(
        map(re.escape, sorted(filter(None, protected), key=len, reverse=True))
    )
    scan = partial(
        _find_entities,
        phrases=phrases and re.compile(rf"(?i)(?<!\w)(?:{phrases})(?!\w)"),
    )
    docs = docs.drop("spans")
    passthrough = F.struct("*").withField("text", F.lit("")).alias("others")
    rows = docs.select("doc_id", "text", passthrough)
    scanned = annotate(rows, scan, f"{_SPANS_SCHEMA}, names array<string>")

    pii_docs = scanned.filter("size(spans) > 0").withColumn(
        "text_key", F.xxhash64("text")
    )
    pii_docs = materialize(pii_docs)
    cooccurrences = _entity_term_cooccurrences(pii_docs, min_texts)
    risky_terms = _find_risky_pairs(
        cooccurrences, docs, max_disclosure, min_texts, max_chance
    )
    risky_terms = balanced_join(
        cooccurrences, risky_terms, ["entity", "term"], "left_semi"
    )
    risky_terms = risky_terms.groupBy("text_key").agg(
        F.collect_set("term").alias("risky")
    )
    redacted_docs = annotate(
        balanced_join(pii_docs, materialize(risky_terms), "text_key", "left"),
        _redact_texts,
        f"text string, {_SPANS_SCHEMA}",
        [normalize_text_column(), F.col("spans"), F.col("risky")],
    )

    columns = F.col("others").withField("text", F.col("text")).alias("row"), "spans"
    clean_docs = scanned.filter("size(spans) = 0")
    return (
        clean_docs.select(*columns)
        .union(redacted_docs.select(*columns))
        .select("row.*", "spans")
    )


def _entity_term_cooccurrences(pii_docs: DataFrame, min_texts: int) -> DataFrame:
    """Return one row per distinct text, recurring ``entity`` and co-occurring ``term``.

    Entities that occur in exactly the same texts have identical statistics and are merged. This
    avoids a cross product of addresses and words when a long address list is mirrored.
    """
    mentions = pii_docs.select("text_key", F.explode("names").alias("name"))
    mentions = materialize(
        mentions.groupBy("text_key", "name").agg(F.count("*").alias("copies"))
    )
    entity_stats = mentions.groupBy("name").agg(
        F.bit_xor("text_key").alias("entity"),
        F.sum("copies").alias("n_entity"),
        F.count("*").alias("texts"),
    )
    entities = (
        balanced_join(
            mentions, entity_stats.filter(F.col("texts") >= min_texts), "name"
        )
        .groupBy("text_key", "copies")
        .agg(F.collect_set(F.struct("entity", "n_entity")).alias("entities"))
    )
    texts = pii_docs.select("text_key", "text", "spans").dropDuplicates(["text_key"])
    inputs = normalize_text_column(), F.col("spans")
    text_terms = annotate(
        texts.join(entities, "text_key"), _term_sets, "terms array<long>", inputs
    )
    text_terms = materialize(text_terms.drop("text", "spans"))
    by_entity = text_terms.select("text_key", "copies", "terms", F.inline("entities"))
    return by_entity.withColumn("term", F.explode("terms")).drop("terms")


def _find_risky_pairs(
    cooccurrences: DataFrame,
    docs: DataFrame,
    max_disclosure: float,
    min_texts: int,
    max_chance: float,
) -> DataFrame:
    def count_docs_per_term(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        for batch in batches:
            counts = _count_terms(batch["text"].to_pylist())
            yield pa.table({"term": counts.values, "n": counts.texts_per_value()})

    doc_freqs = map_slices(
        docs.select("text"),
        lambda p: combine_counts(count_docs_per_term(p)),
        "term long, n long",
    )
    doc_freqs = doc_freqs.groupBy("term").agg(F.sum("n").alias("n_term"))
    pair_counts = cooccurrences.groupBy("entity", "n_entity", "term").agg(
        F.sum("copies").alias("n_both"), F.count("*").alias("texts")
    )
    pair_counts = materialize(pair_counts.filter(F.col("texts") >= min_texts))
    information = F.log(docs.count() / F.col("n_entity"))
    pmi = information + F.log(F.col("n_both") / F.col("n_term"))
    risky_pairs = (
        balanced_join(
            pair_counts, doc_freqs.filter(F.col("n_term") >= min_texts), "term"
        )
        .filter(pmi > max_disclosure * information)
        .filter(F.col("texts") * pmi > -math.log(max_chance))
    )
    return materialize(risky_pairs.select("entity", "term"))


def _find_entities(column: pa.Array, phrases: re.Pattern | str) -> tuple:
    spans = [[]] * len(column)
    names = [[]] * len(column)
    is_candidate = pc.match_substring_regex(
        column, "" if phrases else PREFILTER_PATTERN
    )
    for index in pc.indices_nonzero(is_candidate).to_pylist():
        text = column[index].as_py()
        entities = list(find_identifiers(text))
        if phrases:
            entities += (
                ("protected", *hit.span(), hit[0].lower())
                for hit in phrases.finditer(text)
            )
        spans[index] = [entity[:3] for entity in entities]
        names[index] = sorted({f"{kind}:{value}" for kind, _, _, value in entities})
    return spans, names


def _extract_terms(
    texts: Sequence[str], spans: Sequence[list] = ()
) -> tuple[Runs, np.ndarray, np.ndarray]:
    """Return the alphanumeric runs outside ``spans``, with their term and stem hashes."""
    folded = Texts.code_points(texts).folded("LMN")
    for offset, text_spans in zip(folded.bounds, spans, strict=False):
        for span in text_spans:
            folded.symbols[offset + span["start"] : offset + span["end"]] = SPACE
    runs = folded.runs(folded.symbols != SPACE)
    hasher = SpanHasher(folded.symbols)
    # Include the trailing space so that a term and an identical stem hash differently.
    terms = hasher(runs.starts, runs.ends + 1)
    stems = hasher(runs.starts, np.minimum(runs.starts + _STEM_LENGTH, runs.ends))
    stems = np.where(runs.ends - runs.starts > _STEM_LENGTH, stems, terms)
    return runs, terms.view(np.int64), stems.view(np.int64)


def _count_terms(texts: Sequence[str], spans: Sequence[list] = ()) -> Tally:
    runs, terms, stems = _extract_terms(texts, spans)
    return Tally.of(np.tile(runs.owners, 2), np.concatenate([terms, stems]))


def _term_sets(texts: pa.Array, spans: pa.Array) -> tuple:
    counts = _count_terms(texts.to_pylist(), spans.to_pylist())
    return (counts.per_text(counts.values[counts.numbers], len(texts)),)


def _redact_texts(*columns: pa.Array) -> tuple:
    texts, all_spans = [], []
    for text, entities, risky_terms in zip(
        *(column.to_pylist() for column in columns), strict=True
    ):
        spans = [tuple(entity.values()) for entity in entities]
        if risky_terms:
            runs, terms, stems = _extract_terms([text], [entities])
            is_risky_term = np.isin(terms, risky_terms)
            is_risky_stem = np.isin(stems, risky_terms)
            for kind, mask in ("generalised", ~is_risky_stem), (
                "removed",
                is_risky_stem,
            ):
                bounds = np.column_stack([runs.starts, runs.ends])[is_risky_term & mask]
                spans += ((kind, start, end) for start, end in bounds.tolist())
        texts.append(_mask_spans(text, spans))
        all_spans.append(spans)
    return texts, all_spans


def _mask_spans(text: str, spans: Sequence[tuple[str, int, int]]) -> str:
    """Mask the spans in ``text``. Overlapping spans are merged and use the first span's kind."""
    parts, cursor = [], 0
    for kind, start, end in sorted(spans, key=lambda span: (span[1], -span[2])):
        if start >= cursor:
            stem = text[start : start + _STEM_LENGTH]
            parts += text[cursor:start], (
                f"{stem}*" if kind == "generalised" else f"[{kind}]"
            )
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
