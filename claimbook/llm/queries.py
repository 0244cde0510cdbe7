"""Queries that run each operator on a data directory's full tables with production parameters.

Results have flat schemas. Long outputs, such as token ids and cleaned texts, are returned as
SHA-256 digests.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_sort,
    col,
    concat_ws,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from claimbook.llm import (
    context_tree,
    decontamination,
    embeddings,
    licenses,
    pieces,
    pii,
    repeats,
    secret_scan,
    simhash,
    toxicity,
    unigrams,
)
from claimbook.llm.corpus import assign_fold, read_corpus_table
from claimbook.llm.license_templates import NAME_TEMPLATES
from claimbook.llm.pii_candidates import STRICT_KINDS
from claimbook.llm.pii_examples import generate_synthetic_examples


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts of those in a strict format."""
    detector = pii.fit_detector(generate_synthetic_examples(spark))
    findings = pii.detect_pii(_read_documents(spark, data_dir), detector)
    return _build_span_report(
        findings, F.filter("spans", lambda span: span["strict"]), STRICT_KINDS
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with context tree and unigram models trained on 90% of the corpus."""
    docs = _read_documents(spark, data_dir)
    held_out = assign_fold(col("doc_id"), 10) == 0
    unigram_scores = unigrams.compute_unigram_scores(docs, ~held_out)
    unigram_scores = unigram_scores.withColumnRenamed("log10_probability", "base_score")
    return unigram_scores.join(
        context_tree.compute_code_lengths(docs, ~held_out), "doc_id"
    ).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        col("log10_probability").alias("score"),
        "n_bytes",
        "bits_per_byte",
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license labels and where it names one of four common licenses."""
    name_matches = F.filter(
        "matches", lambda match: match["template"] < len(NAME_TEMPLATES)
    )
    scanned = licenses.scan_licenses(_read_documents(spark, data_dir)).withColumn(
        "named", name_matches
    )
    return scanned.select(
        "doc_id",
        "n_words",
        size("named").cast("bigint").alias("n_base"),
        array_min("named.start").alias("first_word"),
        array_max("named.start").alias("last_word"),
        array_join(array_sort(array_distinct("named.label")), ",").alias("base_labels"),
        array_join("labels", ",").alias("labels"),
        "score",
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag and the benchmark items it overlaps."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return decontamination.flag_contamination(
        _read_documents(spark, data_dir), benchmark
    ).select(
        "doc_id",
        "contaminated",
        size("overlaps").cast("bigint").alias("n_items"),
        array_join(col("overlaps.item_id").cast("array<string>"), ",").alias("items"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and toxic sentences, training on 2/3 of the labels."""
    scored = toxicity.score_toxicity(
        _read_documents(spark, data_dir), train_toxicity_model(spark, data_dir)
    )
    ranges = transform(
        "sentences", lambda span: concat_ws(":", span["start"], span["end"])
    )
    return scored.select(
        "doc_id",
        _has_held_out_label().alias("held_out"),
        "score",
        col("toxic").cast("int").alias("predicted"),
        array_join(ranges, ",").alias("sentences"),
    )


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint and the minimum id in its near-duplicate component."""
    hex_digits = lower(lpad(F.hex("fingerprint"), 16, "0"))
    return simhash.find_near_duplicates(_read_documents(spark, data_dir)).withColumn(
        "fingerprint", hex_digits
    )


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document to SentencePiece ids, decode it again and return digests of both."""
    return with_piece_digests(
        pieces.encode(_read_documents(spark, data_dir), decoded=True)
    ).drop("ids")


REPEATED_PASSAGES_SQL = r"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), windows AS (
    SELECT doc_id, place, string_agg(word, ' ') OVER ahead AS wording FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)
    QUALIFY count(*) OVER ahead = 50
), repeated AS (
    SELECT doc_id, place FROM windows QUALIFY doc_id > min(doc_id) OVER (PARTITION BY wording)
), covered AS (
    SELECT doc_id, unnest(range(place, place + 50)) AS place FROM repeated
), kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS kept_text
    FROM words ANTI JOIN covered USING (doc_id, place) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
    sha256(coalesce(kept_text, '')) AS kept_sha256
FROM texts LEFT JOIN kept USING (doc_id)
"""


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing 50-word passages found in an earlier document."""
    return repeats.remove_repeated_passages(_read_documents(spark, data_dir)).select(
        "doc_id", "n_words", "n_removed", sha2("kept_text", 256).alias("kept_sha256")
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, with counts of those matched by the generic rules."""
    kinds = [rule.kind for rule in secret_scan.GENERIC_RULES]
    findings = secret_scan.find_secrets(_read_documents(spark, data_dir))
    return _build_span_report(
        findings, F.filter("spans", lambda span: span["kind"].isin(kinds)), kinds
    )


EMBEDDING_COMPONENTS_SQL = """
WITH RECURSIVE usable AS MATERIALIZED (
    SELECT vec_id, label, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
        AND len(list_filter(embedding, lambda x: x <> 0)) > 0
), links AS MATERIALIZED (
    SELECT a.vec_id, b.vec_id AS other FROM usable a JOIN usable b USING (label)
    WHERE a.vec_id <> b.vec_id AND CASE WHEN len(a.vector) = len(b.vector)
        THEN list_cosine_similarity(a.vector, b.vector) >= 0.93 END
), reached(vec_id, other) AS (
    SELECT vec_id, vec_id FROM embeddings
    UNION
    SELECT reached.vec_id, links.other FROM reached JOIN links ON links.vec_id = reached.other
)
SELECT vec_id, (SELECT count(*) FROM links WHERE links.vec_id = reached.vec_id) AS n_links,
    min(other) AS component_id, min(other) = vec_id AS kept
FROM reached GROUP BY vec_id
"""


def embedding_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate count and the minimum id in its component."""
    return embeddings.find_near_duplicate_vectors(
        read_corpus_table(spark, data_dir, "embeddings")
    )


ALL = (
    personal_data,
    language_model_scores,
    license_labels,
    benchmark_overlap,
    toxicity_scores,
    simhash_components,
    piece_round_trip,
    repeated_passages,
    secret_findings,
    embedding_components,
)


def train_toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Fit the toxicity model on ``data_dir``, excluding the held-out third of the labels."""
    labels = read_corpus_table(spark, data_dir, "labels").filter(~_has_held_out_label())
    return toxicity.fit_toxicity(_read_documents(spark, data_dir), labels)


def with_piece_digests(encoded: DataFrame) -> DataFrame:
    """Return ``doc_id``, the token count, digests of ``ids`` and ``decoded``, and the ids."""
    return encoded.select(
        "doc_id",
        size("ids").cast("bigint").alias("n_tokens"),
        sha2(concat_ws(",", col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
        "ids",
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents")


def _has_held_out_label() -> Column:
    return assign_fold(col("doc_id"), 3) == 1


def _build_span_report(
    findings: DataFrame, base_spans: Column, kinds: Sequence[str]
) -> DataFrame:
    """Return per-kind counts and a digest of ``base_spans``, plus all spans as a string."""

    def format_spans(column_name: str) -> Column:
        parts = transform(
            column_name, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(parts, ",")

    def count_spans(kind: str) -> Column:
        return size(F.filter("basic", lambda span: span.kind == kind)).cast("bigint")

    return findings.withColumn("basic", base_spans).select(
        "doc_id",
        *(count_spans(kind).alias(f"n_{kind}") for kind in kinds),
        sha2(format_spans("basic"), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )
