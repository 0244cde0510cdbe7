"""Secret scanning: a trigram index prefilters each rule's candidates, and its regex verifies them.

Only SQL functions run on the executors.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    length,
    lit,
    posexplode,
    regexp_extract_all,
    regexp_like,
    split,
    transform,
    when,
)

from claimbook.llm import trigrams
from claimbook.llm.corpus import select_unique_texts
from claimbook.llm.spans import group_spans_by_document
from claimbook.storage import materialize


class SecretRule(NamedTuple):
    """A detection rule whose ``pattern`` is a Java regex that must not match the empty string.

    A match is reported if its capture ``group`` has at least ``min_length`` characters. Matches are
    leftmost and non-overlapping, and one that is too short is not retried.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 0


# Assignments to credential-like names, cloud access key ids, and long hex strings.
GENERIC_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        group=2,
        min_length=12,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{14,}"),
    SecretRule("hex", r"[0-9a-f]{16,}"),
)

# The published formats of widely used keys and tokens.
RULES = (
    *GENERIC_RULES,
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"
        r"(?:[A-Za-z0-9+/=\s]*+-----END [A-Z ]{0,20}PRIVATE KEY-----)?",
    ),
    SecretRule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("google", r"AIza[A-Za-z0-9_-]{35}"),
    SecretRule("stripe", r"[sr]k_live_[A-Za-z0-9]{16,}"),
    SecretRule("jwt", r"(?<![\w-])eyJ[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]*"),
    SecretRule("bearer", r"Bearer [A-Za-z0-9+/_.~=-]{20,}"),
    SecretRule("url_login", r"://[^\s/:@]{1,64}+:[^\s/@]{3,128}+@"),
)


def find_secrets(
    docs: DataFrame, rules: Sequence[SecretRule] = RULES, index: DataFrame | None = None
) -> DataFrame:
    """Return ``doc_id, spans`` for all documents. Spans from different rules may overlap.

    ``index`` is the materialized output of :func:`~claimbook.llm.trigrams.build_trigram_index` for
    these documents; if omitted, the required postings are built. Rules without a mandatory trigram
    scan every text.

    Null and empty texts have no spans, and long texts are not truncated. Spans with the same start
    follow rule order. Rows with a null id are dropped, and duplicate ids resolve to the maximum
    text. Other columns are ignored, and empty input gives empty output.
    """
    texts = select_unique_texts(docs)
    queries = {
        rule: query
        for rule in rules
        if (query := trigrams.build_trigram_query(rule.pattern))
    }
    is_candidate = {
        rule: trigrams.bitmap_contains_doc(col("candidates")[i])
        for i, rule in enumerate(queries)
    }
    scan_input = texts
    if queries:
        index = trigrams.build_trigram_index(texts) if index is None else index
        blocks = materialize(
            trigrams.find_candidate_blocks(index, [*queries.values()]), "candidates"
        )
        scan_input = texts.withColumn("block", trigrams.doc_block_id()).join(
            blocks, "block", "left"
        )
    match_exprs = [
        when(is_candidate.get(rule, lit(True)), _match_rule(rule)) for rule in rules
    ]
    matches = scan_input.select(
        "doc_id", posexplode(array(*match_exprs)).alias("rule", "matches")
    )
    kinds = [rule.kind for rule in rules]
    return group_spans_by_document(texts, _matches_to_spans(matches, kinds), kinds)


def _match_rule(rule: SecretRule) -> Column:
    """Return each match's preceding gap, its length and whether it meets ``min_length``."""
    text, pattern = col("text"), lit(rule.pattern)
    groups = regexp_extract_all(text, pattern, rule.group)
    matches = arrays_zip(
        transform(split(text, pattern), length).alias("gap"),
        transform(regexp_extract_all(text, pattern, 0), length).alias("length"),
        transform(groups, lambda group: length(group) >= rule.min_length).alias(
            "counts"
        ),
    )
    return when(regexp_like(text, pattern), matches)


def _matches_to_spans(matches: DataFrame, kinds: list[str]) -> DataFrame:
    """Compute ``doc_id, kind, start, end`` from a running sum of gap and match lengths."""
    exploded = matches.select(
        "doc_id", "rule", posexplode("matches").alias("number", "match")
    )
    window_spec = Window.partitionBy("doc_id", "rule").orderBy("number")
    end = F.sum(col("match.gap") + col("match.length")).over(window_spec)
    return (
        exploded.withColumn("end", end)
        .filter("match.counts")
        .select(
            "doc_id",
            lit(kinds)[col("rule")].alias("kind"),
            (col("end") - col("match.length")).alias("start"),
            "end",
        )
    )
