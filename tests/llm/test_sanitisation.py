"""PII sanitisation tests. All names, addresses and numbers are synthetic."""

import re
from hashlib import sha256

from hypothesis import example, given, settings
from hypothesis import strategies as st

from flocklens.llm import queries
from flocklens.llm.identifiers import IDENTIFIER_KINDS, find_identifiers
from flocklens.llm.sanitisation import sanitise
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_text,
    read_sample_rows,
)
from tests.support import rows, sample_dir

PII_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}


def reference_pii_matches(text):
    for kind, pattern in PII_PATTERNS.items():
        for match in re.finditer(pattern, text):
            digits = [int(digit) for digit in re.findall("[0-9]", match[0])][::-1]
            luhn_sum = sum(
                d if i % 2 == 0 else 2 * d - 9 * (d > 4) for i, d in enumerate(digits)
            )
            if (
                kind == "email"
                or (kind == "ip" and max(map(int, match[0].split("."))) <= 255)
                or (kind == "card" and 13 <= len(digits) <= 19 and luhn_sum % 10 == 0)
                or (kind == "phone" and 9 <= len(digits) <= 15)
            ):
                yield kind, *match.span()


FRAGMENTS = [
    *"a@._-+ (é0",
    "@b.c",
    "1.",
    "0255.",
    "256",
    "10.0.0.1",
    "+1 555",
    "4111 ",
    "1111",
]


@settings(max_examples=1000, deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join))
@example("a@b.c_d@e.f @g.h@i.j 4111-1111-1111-1111 1.2.3.4.5.6.7.8 +1 (555) 010-0000.")
def test_identifiers_match_reference_regexes(text):
    assert [match[:3] for match in find_identifiers(text)] == list(
        reference_pii_matches(text)
    )


def test_very_long_words_and_numbers_are_scanned_in_linear_time():
    text = f"{'a' * 10**6} {'7' * 10**6} {'9' * 5000}.1.1.1 x@example.com"
    assert [match[3] for match in find_identifiers(text)] == ["x@example.com"]


def test_pii_in_sample_documents_matches_reference_regexes(spark):
    data_dir = sample_dir("sf0.01")
    rows_by_id = collect_by_id(queries.personal_data(spark, data_dir))
    for doc in read_sample_rows(data_dir, "documents"):
        matches, row = list(reference_pii_matches(doc["text"] or "")), rows_by_id.pop(
            doc["doc_id"]
        )
        expected_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in matches
        )
        assert [row[f"n_{kind}"] for kind in IDENTIFIER_KINDS] == [
            expected_spans.count(kind) for kind in IDENTIFIER_KINDS
        ]
        assert row["base_sha256"] == sha256(expected_spans.encode()).hexdigest()
        assert row["spans"].startswith(expected_spans)
    assert not rows_by_id


def test_quasi_identifiers_are_generalised_or_removed(spark, as_if_large):
    clean_texts = [f"write to the marsh {generate_text(n, 8)}" for n in range(300)]
    pii_texts = [
        f"🎈 Write to Marwenna Zyxley at mz@example.com, note{n}" for n in range(4)
    ]
    duplicates = ["Quorbel has 10.0.0.1"] * 5
    texts = [*pii_texts, *duplicates, *(f"at {text}" for text in clean_texts)]
    result = collect_by_id(sanitise(documents(spark, texts)))
    assert result[0]["text"] == "🎈 Write to Mar* [removed] at [email], note0"
    assert [tuple(span.values()) for span in result[0]["spans"]] == [
        ("email", 30, 44),
        ("generalised", 11, 19),
        ("removed", 20, 26),
    ]
    assert result[4]["text"] == "Quorbel has [ip]"
    assert all(result[n]["text"] == texts[n] for n in range(9, len(texts)))


def test_disclosure_threshold_controls_redaction_of_shared_terms(spark):
    texts = (
        [f"Ann Example sails {n}" for n in "abcd"] + ["he sails"] * 4 + ["other"] * 248
    )
    docs = documents(spark, texts)
    # The protected phrase has 6 bits of information content; "sails" discloses 5 of them.
    for threshold, expected_word in ((0.82, "[removed]"), (0.84, "sails")):
        result = collect_by_id(
            sanitise(docs, protected=["ann example"], max_disclosure=threshold)
        )
        assert (result[0]["text"], result[4]["text"]) == (
            f"[protected] {expected_word} a",
            "he sails",
        )


def test_edge_case_rows_and_conflicting_columns_pass_through(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *["call +4222222222222 now"] * 2,
        f"{EDGE_CASE_TEXTS[-1]} a@example.org",
    ]
    ids = [*range(len(EDGE_CASE_TEXTS)), 50, 50, None]
    sentinels = ["m"] * len(texts)
    docs = documents(
        spark, texts, ids, spans=sentinels, others=sentinels, risky=sentinels
    )
    masked = [
        *EDGE_CASE_TEXTS,
        *["call [phone] now"] * 2,
        f"{EDGE_CASE_TEXTS[-1]} [email]",
    ]
    assert rows(sanitise(docs).drop("spans")) == list(
        zip(ids, masked, sentinels, sentinels, strict=True)
    )
    assert sanitise(documents(spark, [])).isEmpty()
