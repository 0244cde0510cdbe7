import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import inline

from claimbook.llm import pii, queries
from claimbook.llm.pii_candidates import (
    STRICT_KINDS,
    find_candidates,
    find_strict_spans,
)
from claimbook.llm.pii_examples import generate_synthetic_examples
from claimbook.llm.spans import redact
from tests.llm import corpora
from tests.support import assert_same_rows

# All addresses and numbers in this file are synthetic test data.
FRAGMENTS = (
    "a",
    "@",
    "b.c",
    ".",
    "_",
    "+1",
    " ",
    "-",
    "(",
    "0",
    "256",
    "1.2.",
    "4242 4242",
    "é😀",
)
REDACTIONS = {
    "Écris à ana [at] example [dot] org 😀": "Écris à [EMAIL] 😀",
    "see ana@example.com, 192.0.2.17 or +1 (202) 555-0143.": "see [EMAIL], [IP] or [PHONE].",
    "reach me on (202) 555-0143 today": "reach me on [PHONE] today",
    "phone: 2025550143": "phone: [PHONE]",
    "invoice: 2025550143": "invoice: 2025550143",
    "both 4242424242424242 5555555555554444 work": "both [CARD] [CARD] work",
    "not 4242424242424241 though": "not 4242424242424241 though",
    "host 2001:db8::8a2e:73 is down": "host [IP] is down",
    "2024-03-15, 12:30:45, lib@21 sold 2 500 000": "2024-03-15, 12:30:45, lib@21 sold 2 500 000",
    "a strict format always goes: lib@2.1.0": "a strict format always goes: [EMAIL]",
}


def reference_strict_spans(text):
    def extract_digits(value):
        return [int(char) for char in value if char.isdigit()]

    def is_valid_card(value):
        luhn_terms = [
            digit * (1 + n % 2)
            for n, digit in enumerate(reversed(extract_digits(value)))
        ]
        return (
            14 <= len(luhn_terms) <= 19
            and sum(term - 9 * (term > 9) for term in luhn_terms) % 10 == 0
        )

    formats = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (r"[0-9]([ -]?[0-9])+", is_valid_card),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 10 <= len(extract_digits(value)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in formats.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


@pytest.fixture(scope="module")
def detector(spark):
    return pii.fit_detector(generate_synthetic_examples(spark))


@settings(max_examples=500)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join))
def test_strict_spans_match_regex_reference(text):
    assert list(find_strict_spans(text)) == reference_strict_spans(text)


def test_query_reports_all_strict_spans(spark, sample_texts, tmp_path):
    rng = random.Random(0)
    random_texts = ["".join(rng.choices(FRAGMENTS, k=60)) for _ in range(200)]
    texts = [
        *sample_texts,
        *random_texts,
        "a@b.c_d@e.f",
        "word " * 50_000 + "a@b.c",
        None,
        "",
    ]
    result = queries.personal_data(spark, corpora.write_documents(tmp_path, texts))
    rows_by_id = corpora.index_by_id(result)
    for doc_id, text in enumerate(texts):
        spans = reference_strict_spans(text or "")
        counts = [
            sum(kind == strict_kind for kind, _, _ in spans)
            for strict_kind in STRICT_KINDS
        ]
        formatted_spans = corpora.format_spans(spans, STRICT_KINDS)
        assert rows_by_id[doc_id][:6] == (
            doc_id,
            *counts,
            corpora.sha256(formatted_spans),
        )
        assert set(formatted_spans.split(",")) <= {
            "",
            *rows_by_id[doc_id].spans.split(","),
        }


def test_candidates_include_overlapping_spans():
    spans = {candidate[:3] for candidate in find_candidates("202 555 0143 99")}
    assert {
        ("phone", 0, 12),
        ("phone", 0, 15),
        ("phone", 4, 15),
        ("ssn", 4, 15),
    } <= spans


@pytest.mark.parametrize(
    ("kind", "value"),
    [("phone", "00 33 1 23 45 67 89"), ("card", " ".join("42" * 9 + "8"))],
)
def test_number_with_many_digit_groups_yields_full_span_candidate(kind, value):
    assert (kind, 0, len(value)) in {
        candidate[:3] for candidate in find_candidates(value)
    }


def test_number_with_many_digit_groups_is_fully_redacted(spark, detector):
    non_pii_text = "scores 3 1 4 1 5 9 2 6 5 3 5 8 9 7 9 3 2 3 8 4 6"
    texts = [
        "call 00 33 1 23 45 67 89 today",
        "card 42 42 42 42 42 42 42 42 works",
        non_pii_text,
    ]
    docs = corpora.make_documents(spark, texts)
    redacted = redact(docs, pii.detect_pii(docs, detector))
    assert_same_rows(
        redacted,
        [(0, "call [PHONE] today"), (1, "card [CARD] works"), (2, non_pii_text)],
    )


def test_redaction_depends_on_format_and_context(spark, detector):
    docs = corpora.make_documents(spark, list(REDACTIONS))
    redacted = redact(docs, pii.detect_pii(docs, detector))
    assert_same_rows(redacted, list(enumerate(REDACTIONS.values())))


def test_precision_and_recall_on_held_out_examples(spark, detector):
    held_out = generate_synthetic_examples(spark, 8000).filter("doc_id >= 6000")
    expected, predicted = (
        {row[:4] for row in df.select("doc_id", inline("spans")).collect()}
        for df in (held_out, pii.detect_pii(held_out, detector))
    )
    assert len(expected & predicted) >= 0.95 * max(len(expected), len(predicted))


def test_handles_noisy_and_empty_input(spark, detector):
    texts = [*corpora.EDGE_CASE_TEXTS[:-1], "ana@example.com"]
    result = pii.detect_pii(corpora.make_noisy_documents(spark, texts), detector)
    expected = [(n, ["email"] * (text == texts[-1])) for n, text in enumerate(texts)]
    assert_same_rows(result.select("doc_id", "spans.kind"), expected)
    assert pii.detect_pii(corpora.make_documents(spark, []), detector).isEmpty()
