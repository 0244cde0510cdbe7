import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from claimbook.llm import queries
from claimbook.llm.__main__ import main
from claimbook.llm.licenses import TokenAutomaton, scan_licenses, tokenize_words
from tests.llm import corpora
from tests.support import assert_same_rows

LICENSE_PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
MIT_GRANT = """
 * Permission is hereby granted, free of charge, to any person obtaining a copy of this font,
 * to deal in the Font Software without restriction, including without limitation the rights to
 * use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of it.
"""


def reference_license_mentions(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    mentions = [
        (pos, label)
        for phrase, label in LICENSE_PHRASES.items()
        for pos in range(len(words))
        if words[pos : pos + len(phrase.split())] == phrase.split()
    ]
    starts = [pos for pos, _ in mentions]
    labels = ",".join(sorted({label for _, label in mentions}))
    return (
        len(words),
        len(mentions),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


def test_query_finds_all_license_mentions(spark, sample_texts, tmp_path):
    license_edge_cases = [
        "CC cc-BY_cc by",
        "MIT\nLicense apache licenseé",
        "submit license",
        "mİt license",
    ]
    texts = [*sample_texts, *license_edge_cases, *corpora.EDGE_CASE_TEXTS]
    result = queries.license_labels(
        spark, corpora.write_documents(tmp_path, texts)
    ).collect()
    assert_same_rows(
        [row[:6] for row in result],
        [(n, *reference_license_mentions(t)) for n, t in enumerate(texts)],
    )
    for row in result:
        assert set(row.base_labels.split(",")) <= {"", *row.labels.split(",")}
        assert (0 < row.score <= 1) if row.labels else row.score == 0


def test_mandatory_wording_must_match_exactly(spark):
    texts = [
        MIT_GRANT,
        MIT_GRANT.replace("free of charge", "for a fee"),
        "Licensed under CC BY-NC 4.0",
    ]
    assert_same_rows(
        scan_licenses(corpora.make_documents(spark, texts)).select(
            "doc_id", "labels", "score"
        ),
        [(0, ["mit"], 1.0), (1, [], 0.0), (2, ["cc-by", "cc-by-nc-4.0"], 0.8)],
    )


def _make_optional(parts):
    markup, pattern = map("".join, zip(*parts, strict=True))
    return f"<<beginOptional>>{markup}<<endOptional>>", f"(?:{pattern})?"


TEMPLATE_PARTS = st.recursive(
    st.sampled_from(
        [
            (" a ", "a"),
            (" b ", "b"),
            ('<<var;words="0,2">>', ".{0,2}"),
            ('<<var;words="1,3">>', ".{1,3}"),
        ]
    ),
    lambda inner: st.lists(inner, min_size=1, max_size=3).map(_make_optional),
    max_leaves=4,
)


@given(
    st.lists(TEMPLATE_PARTS, max_size=2),
    st.lists(TEMPLATE_PARTS, max_size=3),
    st.text("abc", max_size=9),
)
def test_automaton_matches_equivalent_regex(prefix, suffix, letters):
    markup, pattern = map("".join, zip(*prefix, (" c ", "c"), *suffix, strict=True))
    positions = range(len(letters) + 1)
    longest_matches = {
        a: b
        for a in positions
        for b in positions
        if re.fullmatch(pattern, letters[a:b])
    }
    assert (
        dict(TokenAutomaton(markup).matches(tokenize_words(" ".join(letters))))
        == longest_matches
    )


@pytest.mark.parametrize(
    "markup", ["<<var>>", "a <<beginOptional>>", "a <<endOptional>>", "a <<b>>"]
)
def test_rejects_invalid_markup(markup):
    with pytest.raises(ValueError, match="template"):
        TokenAutomaton(markup)


def test_handles_noisy_and_empty_input(spark):
    result = scan_licenses(corpora.make_noisy_documents(spark, ["mit license"])).select(
        "doc_id", "n_words"
    )
    assert_same_rows(result, [(0, 2), (0, 2), (0, 0), (None, 2)])
    assert scan_licenses(corpora.make_documents(spark, [])).isEmpty()


def test_cli_runs_license_scan(spark, tmp_path):
    main(
        [
            "license_labels",
            corpora.write_documents(tmp_path, [MIT_GRANT]),
            f"{tmp_path}/out",
        ]
    )
    assert spark.read.parquet(f"{tmp_path}/out").first().labels == "mit"
