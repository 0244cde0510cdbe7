import random
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from claimbook.llm import queries, trigrams
from claimbook.llm.secret_scan import RULES, SecretRule, find_secrets
from claimbook.llm.spans import redact
from tests.llm import corpora
from tests.support import assert_same_rows, make_df, get_plan

# All credentials in this file are fake test values.
SECRETS = {
    "private_key": "-----BEGIN TEST PRIVATE KEY-----\nMADE+UP=\n-----END TEST PRIVATE KEY-----",
    "github": "ghp_" + "X" * 36,
    "slack": "xoxb-" + "X" * 12,
    "google": "AIza" + "X" * 35,
    "stripe": "sk_live_" + "X" * 20,
    "jwt": "eyJXXXXXXXX.eyJXXXXXXXX.XXXX",
    "bearer": "Bearer " + "X" * 24,
    "url_login": "://someone:madeup@",
}
FRAGMENTS = (
    "Token",
    "secret",
    "API_KEY",
    "toKen",
    "=",
    ": ",
    '"',
    " ",
    "AKIA",
    "X7X7X7X",
    "c0ffee00",
    "😀é",
)
ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""


def reference_findings(text):
    matches = {
        "assign": [m for m in re.finditer(ASSIGNMENT_PATTERN, text) if len(m[2]) >= 12],
        "access": [m for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18],
        "hex": [m for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16],
    }
    spans = corpora.format_spans(
        [(kind, *m.span()) for kind in matches for m in matches[kind]], list(matches)
    )
    return *map(len, matches.values()), corpora.sha256(spans), spans


def matches_query(query, text):
    if isinstance(query, str):
        return query in text.lower()
    return (all if query.needs_all else any)(
        matches_query(part, text) for part in query.parts
    )


def test_secret_findings_match_full_scan(
    spark, sample_texts, tmp_path, as_at_scale, capsys
):
    rng = random.Random(0)
    random_texts = ["".join(rng.choices(FRAGMENTS, k=40)) for _ in range(400)]
    chained_assignment = "token=secret: ghijklmnopqrstuv"
    many_matches = "é c0ffee00c0ffee00" * 20_000
    texts = [
        *sample_texts,
        *random_texts,
        chained_assignment,
        many_matches,
        *corpora.EDGE_CASE_TEXTS,
    ]
    result = queries.secret_findings(spark, corpora.write_documents(tmp_path, texts))
    expected = [
        (doc_id, *reference_findings(text or "")) for doc_id, text in enumerate(texts)
    ]
    assert all(any(row[count_index] for row in expected) for count_index in (1, 2, 3))
    assert_same_rows(result, expected)
    assert not re.search("Python|Arrow|Pandas", get_plan(result, capsys))


def test_detects_known_secret_formats_for_any_doc_id(spark):
    doc_ids = [-(2**63), -65, -1, 0, 63, 64, 2**40, 2**63 - 1]
    cases = dict(zip(doc_ids, SECRETS.items(), strict=True))
    docs = corpora.make_noisy_documents(
        spark, {doc_id: f"😀 {value} end" for doc_id, (_, value) in cases.items()}
    )
    expected = [
        (doc_id, [(kind, 2, 2 + len(value))]) for doc_id, (kind, value) in cases.items()
    ]
    assert_same_rows(find_secrets(docs), expected)


def test_verifies_only_index_candidates(spark, tmp_path):
    docs = corpora.make_documents(spark, ["Needle 123", "needle 123"])
    trigrams.build_trigram_index(docs.filter("doc_id = 0")).write.parquet(
        str(tmp_path / "index")
    )
    rules = [SecretRule("indexed", "(?i)needle"), SecretRule("scanned", "[0-9]+")]
    findings = find_secrets(docs, rules, spark.read.parquet(str(tmp_path / "index")))
    assert_same_rows(
        findings.select("doc_id", "spans.kind"),
        [(0, ["indexed", "scanned"]), (1, ["scanned"])],
    )


def test_only_rules_without_required_trigrams_need_full_scan():
    assert [
        rule.kind for rule in RULES if not trigrams.build_trigram_query(rule.pattern)
    ] == ["hex"]
    for pattern in (
        "ab",
        "abc|d",
        "(abc)*x",
        "[^a]bc",
        r"\p{L}abc",
        "[a[b]]cde",
        "(?iu)secret",
    ):
        assert trigrams.build_trigram_query(pattern) is None
    query = trigrams.build_trigram_query("abcd.*(efg|hij)")
    assert [
        matches_query(query, text) for text in ("hij bcd abc", "abcd", "abc efg")
    ] == [True, False, False]


PATTERNS = st.recursive(
    st.sampled_from(["a", "B", "abc", "cab", "é", ".", "[ab]", "[^a]", "[a-c]"]),
    lambda children: st.builds(
        str.format,
        st.sampled_from(["{}{}", "({}|{})", "({})?{}", "{}({})+", "({})*{}"]),
        children,
        children,
    ),
    max_leaves=8,
)


@given(st.data(), PATTERNS)
def test_every_regex_match_satisfies_trigram_query(data, pattern):
    text = data.draw(st.from_regex(pattern, fullmatch=True, alphabet="abcBéx"))
    query = trigrams.build_trigram_query(pattern)
    assert query is None or matches_query(query, text)


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ('é😀 token = "c0ffee00c0ffee00" end', 'é😀 [ASSIGN]" end'),
        ("﻿c0ffee00c0ffee00﻿" + SECRETS["github"], "﻿[HEX]﻿[GITHUB]"),
        ("é c0ffee00c0ffee00" * 20_000, "é [HEX]" * 20_000),
    ],
    ids=["nested", "at the ends", "many"],
)
def test_redact_replaces_only_matched_spans(spark, text, expected):
    rows = [(text, 1, len(text)), ("clean", 2, 99), (None, 3, None)]
    docs = corpora.with_conflicting_columns(
        make_df(spark, "text string, doc_id long, n_chars int", rows)
    )
    redacted = redact(docs, find_secrets(docs))
    assert redacted.dtypes == docs.dtypes
    assert_same_rows(
        [row[:3] for row in redacted.collect()],
        [(expected, 1, len(expected)), *rows[1:]],
    )


def test_empty_input_has_no_findings(spark):
    assert find_secrets(corpora.make_documents(spark, [])).isEmpty()
