"""Grouping and redaction of text spans: end-exclusive code point ranges labeled with a kind."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_position,
    array_prepend,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    decode,
    encode,
    length,
    lit,
    make_valid_utf8,
    size,
    sort_array,
    struct,
    transform,
    upper,
    when,
)

from claimbook.storage import materialize

_BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}".encode("utf-32-be")


def group_spans_by_document(
    texts: DataFrame, spans: DataFrame, kinds: Sequence[str]
) -> DataFrame:
    """Collect each document's ``spans`` into an array, sorted by start and then ``kinds`` order.

    ``spans`` has ``doc_id, kind, start, end``; any additional columns also become struct fields.
    """
    rank = array_position(lit(list(kinds)), col("kind"))
    span = struct(*(name for name in spans.columns if name != "doc_id"))
    ranked = struct("start", rank.alias("rank"), span.alias("span"))
    spans_by_doc = spans.groupBy("doc_id").agg(
        sort_array(collect_list(ranked))["span"].alias("spans")
    )
    joined = texts.select("doc_id").join(spans_by_doc, "doc_id", "left")
    return joined.select("doc_id", coalesce("spans", array()).alias("spans"))


def redact(docs: DataFrame, findings: DataFrame) -> DataFrame:
    """Replace each span in ``findings``, joined on ``doc_id``, with its kind, such as ``[EMAIL]``.

    Overlapping spans are merged and take the kind of the first. All rows and columns are preserved,
    and ``n_chars``, if present, is recomputed for redacted texts.
    """
    nonempty_findings = materialize(
        findings.filter(size("spans") > 0).select("doc_id", "spans"), "findings"
    )
    joined = docs.select("doc_id", struct("*").alias("row")).join(
        nonempty_findings, "doc_id", "left"
    )
    has_spans = col("spans").isNotNull()
    row = col("row")
    utf32_text = when(has_spans, encode(make_valid_utf8(row["text"]), "UTF-32"))
    redacted = _let(utf32_text, lambda text: _redact_spans(text, col("spans")))
    joined = joined.select("row", when(has_spans, redacted).alias("cleaned"))
    row = row.withField("text", coalesce("cleaned", row["text"]))
    if "n_chars" in docs.columns:
        n_chars = length("cleaned").cast(docs.schema["n_chars"].dataType)
        row = row.withField("n_chars", coalesce(n_chars, row["n_chars"]))
    return joined.select(row.alias("row")).select("row.*")


def _redact_spans(utf32_text: Column, spans: Column) -> Column:
    """Redact spans from UTF-32 bytes, whose fixed width allows constant-time indexing.

    With starts and ends sorted independently, the text outside all spans is exactly the gaps
    between each end and the next start.
    """
    starts = array_append(spans["start"], (length(utf32_text) / 4).cast("bigint"))
    ends = array_prepend(sort_array(spans["end"]), 0)
    gaps = arrays_zip(
        ends.alias("start"), starts.alias("end"), spans["kind"].alias("next_kind")
    )

    def render_gap(gap: Column) -> Column:
        gap_bytes = utf32_text.substr(
            4 * gap["start"] + 1, 4 * (gap["end"] - gap["start"])
        )
        text = decode(concat(lit(_BYTE_ORDER_MARK), gap_bytes), "UTF-32")
        placeholder = concat(lit("["), upper(gap["next_kind"]), lit("]"))
        return when(gap["end"] >= gap["start"], concat_ws("", text, placeholder))

    return array_join(transform(gaps, render_gap), "")


def _let(value: Column, body) -> Column:
    """Evaluate ``value`` once, however often ``body`` uses it inside a loop."""
    return transform(array(value), body)[0]
