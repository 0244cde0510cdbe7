"""PII detection: generate candidate spans, then classify them with gradient-boosted trees."""

import itertools
from collections.abc import Iterator
from dataclasses import dataclass
from operator import itemgetter

import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, create_map, floor, lit

from claimbook.llm.batches import flat_map
from claimbook.llm.corpus import assign_fold, select_unique_texts, sanitized_text
from claimbook.llm.pii_candidates import KINDS, find_candidates
from claimbook.llm.spans import group_spans_by_document
from claimbook.storage import materialize

_CANDIDATE_SCHEMA = "doc_id bigint, kind string, start bigint, end bigint, strict boolean, features array<double>"
_SPAN_TYPE = (
    "struct<kind:string, start:bigint, end:bigint, strict:boolean, probability:double>"
)


@dataclass(frozen=True)
class PiiDetector:
    """A calibrated classifier and the minimum probability for redacting each kind of PII."""

    model: PipelineModel
    thresholds: dict[str, float]


def detect_pii(docs: DataFrame, detector: PiiDetector) -> DataFrame:
    """Return ``doc_id, spans`` for all documents, ready for :func:`claimbook.llm.spans.redact`.

    A span has ``kind, start, end, strict, probability``. Strict matches are always kept, even if
    they overlap. Other spans are kept if they meet their kind's threshold and do not overlap an
    already selected span. Priority goes to strict, then more probable, longer and earlier spans.

    Null and empty texts have no spans, and long texts are not truncated. Rows with a null id are
    dropped, and duplicate ids resolve to the maximum text. Other columns are ignored, and empty
    input returns an empty result.
    """
    texts = select_unique_texts(docs)
    scored = detector.model.transform(_with_feature_vectors(generate_candidates(texts)))
    thresholds = create_map(*map(lit, itertools.chain(*detector.thresholds.items())))
    accepted = scored.filter(
        col("strict") | (col("probability") >= thresholds[col("kind")])
    )
    spans = accepted.select("doc_id", "kind", "start", "end", "strict", "probability")
    spans_by_doc = group_spans_by_document(texts, spans, KINDS)

    @arrow_udf(f"array<{_SPAN_TYPE}>")
    def resolve_overlaps(span_lists: pa.Array) -> pa.Array:
        return pa.array(
            [_remove_overlaps(row.as_py()) for row in span_lists], span_lists.type
        )

    return spans_by_doc.withColumn("spans", resolve_overlaps("spans"))


def generate_candidates(texts: DataFrame) -> DataFrame:
    """Return all candidate spans and their features for the given ``doc_id, text`` rows."""
    return flat_map(
        texts,
        lambda doc_id, text: ((doc_id, *span) for span in find_candidates(text)),
        _CANDIDATE_SCHEMA,
    )


def fit_detector(
    annotated: DataFrame, precision: float = 0.95, n_trees: int = 12
) -> PiiDetector:
    """Train a detector on ``doc_id, text, spans``, where the spans annotate all PII in the text.

    The classifier is trained on candidates from three quarters of the documents. The rest are held
    out to calibrate its scores with isotonic regression and to select, for each kind, the lowest
    threshold of at least 0.5 that achieves the target ``precision``.
    """

    def label_candidates(
        doc_id: int, text: str, spans: list[dict] | None
    ) -> Iterator[tuple]:
        true_spans = set(map(itemgetter("kind", "start", "end"), spans or []))
        return (
            (doc_id, *span, float(span[:3] in true_spans))
            for span in find_candidates(text)
        )

    docs = annotated.select("doc_id", sanitized_text(), "spans")
    examples = materialize(
        flat_map(docs, label_candidates, f"{_CANDIDATE_SCHEMA}, label double"), "cases"
    )
    examples = _with_feature_vectors(examples)
    is_holdout = assign_fold(col("doc_id"), 4) == 0
    classifier = GBTClassifier(
        maxIter=n_trees, maxDepth=7, stepSize=0.5, minInstancesPerNode=3, seed=0
    )
    gbt_model = classifier.fit(examples.filter(~is_holdout)).setProbabilityCol("votes")
    calibrator = IsotonicRegression(
        featuresCol="votes", featureIndex=1, predictionCol="probability"
    )
    model = PipelineModel(
        [gbt_model, calibrator.fit(gbt_model.transform(examples.filter(is_holdout)))]
    )
    return PiiDetector(
        model,
        _select_thresholds(model.transform(examples.filter(is_holdout)), precision),
    )


def _with_feature_vectors(candidates: DataFrame) -> DataFrame:
    return candidates.withColumn("features", array_to_vector("features"))


def _select_thresholds(scored: DataFrame, precision: float) -> dict[str, float]:
    """Select each kind's threshold in steps of 0.01, or infinity if none achieves ``precision``."""
    percent = floor(col("probability") * 100).alias("percent")
    bins = scored.groupBy("kind", percent).agg(F.sum(col("label") - precision))
    thresholds = dict.fromkeys(KINDS, float("inf"))
    cumulative_margin = dict.fromkeys(KINDS, 0.0)
    rows = bins.filter(col("percent") >= 50).collect()
    for kind, bin_percent, bin_margin in sorted(rows, key=itemgetter(1), reverse=True):
        cumulative_margin[kind] += bin_margin
        if cumulative_margin[kind] >= 0:
            thresholds[kind] = bin_percent / 100
    return thresholds


def _remove_overlaps(spans: list[dict]) -> list[dict]:
    def get_priority(index: int) -> tuple:
        span = spans[index]
        return span["strict"], span["probability"], span["end"] - span["start"], -index

    covered = bytearray(max((span["end"] for span in spans), default=0))
    selected_indices = []
    for index in sorted(range(len(spans)), key=get_priority, reverse=True):
        start = spans[index]["start"]
        end = spans[index]["end"]
        if spans[index]["strict"] or not any(covered[start:end]):
            covered[start:end] = b"\1" * (end - start)
            selected_indices.append(index)
    return [spans[index] for index in sorted(selected_indices)]
