"""Toxic document and sentence detection, trained on document-level labels only.

This is multiple-instance learning: a document is a bag of sentences, and is toxic if any sentence
is. Its score is the noisy-OR ``1 - (1 - leak) * product(1 - sentence probability)``, where the
leak accounts for toxicity that no vocabulary term explains.

A sentence's odds grow exponentially with the weights of its distinct terms, and are 0 if it has no
weighted terms. Sentences are scored independently, so an insult contributes the same regardless of
document length. Learned prior odds and a minimum sentence probability keep the scores of long
non-toxic documents low.
"""

import math
import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, explode, lit, log

from claimbook.llm.batches import map_text
from claimbook.llm.corpus import sample_labelled_documents, select_unique_texts

THRESHOLD = 0.7

_SENTENCE = re.compile(r"[^.!?。！？\s][^.!?。！？\n]*[.!?。！？]*")
_WORD = re.compile(r"\w{1,64}")
_STEM_LENGTH = 5
_PRIOR_ODDS = 1 / 3
_TOXIC_SENTENCE_THRESHOLD = 0.5
# Sentences below this probability don't contribute to the score, however many there are.
_WEAK_SIGNAL = 0.05
# Minimum log-likelihood ratio of a term's toxic rate against the base rate.
_MIN_EVIDENCE = 5.0
_SMOOTHING_TEXTS = 3
# Cap on the sum of weights. Above it, the probability rounds to 1 in double precision anyway.
_MAX_WEIGHT = 100.0
_LOG_LEAK_RANGE = (-20.0, -1.0)
_TOLERANCE = 1e-5
_EARLY_STOPPING_PATIENCE = 25
_PREDICTION_TYPE = "struct<score:double, sentences:array<struct<start:int, end:int, probability:double>>>"


@dataclass(frozen=True)
class ToxicityModel:
    """Model parameters: leak (the score with no known terms), term weights, sentence prior odds."""

    leak: float
    weights: dict[str, float]
    prior_odds: float = 1 / 9

    def judge(self, text: str) -> tuple[float, list[tuple[int, int, float]]]:
        """Return the text's toxicity score and the span and probability of each toxic sentence."""
        clean_probability, toxic_spans = 1 - self.leak, []
        for sentence in _SENTENCE.finditer(text):
            if weight := sum(
                filter(None, map(self.weights.get, terms_of(sentence[0])))
            ):
                odds = float(_odds(weight, self.prior_odds))
                if (probability := odds / (1 + odds)) >= _WEAK_SIGNAL:
                    clean_probability /= 1 + odds
                if probability >= _TOXIC_SENTENCE_THRESHOLD:
                    toxic_spans.append((*sentence.span(), probability))
        return 1 - clean_probability, toxic_spans

    def verdict(self) -> Column:
        """Apply :meth:`judge` to the ``text`` column, returning a ``score, sentences`` struct."""
        return map_text(self.judge, _PREDICTION_TYPE)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return ``doc_id, score, sentences, toxic`` for each row, without a shuffle.

    ``sentences`` lists the code point spans of the sentences that are more likely toxic than not.
    ``toxic`` is true if the score is at least ``threshold``. The score depends only on the text.

    Null and empty texts get the model's leak, which is below 1/3, as their score. Long texts are
    not truncated. Duplicate rows and rows with a null id each get their own result. Other columns
    are ignored, and empty input gives empty output.
    """
    scored = docs.select("doc_id", model.verdict().alias("verdict")).select(
        "doc_id", "verdict.*"
    )
    return scored.withColumn("toxic", col("score") >= threshold)


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Drop the rows that :func:`score_toxicity` flags as toxic, preserving all columns."""
    return docs.filter(model.verdict()["score"] < threshold)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_documents: int = 40_000,
    max_bytes: int = 128 << 20,
    max_terms: int = 4096,
    penalty: float = 0.1,
) -> ToxicityModel:
    """Train a model from ``labels`` with columns ``doc_id, toxic`` (0 or 1).

    Training uses a deterministic sample of at most ``max_documents`` labelled documents and
    ``max_bytes`` of text. Up to ``max_terms`` terms that are significantly more frequent in toxic
    texts get non-negative weights. ``penalty`` regularises each weight towards the term's log odds
    ratio, so that a term isn't explained away by terms it happens to co-occur with.

    Null labels and labels with no matching document are ignored. If an id has several labels, the
    maximum is used. If no informative terms are found, the model flags nothing as toxic.
    """
    doc_labels = labels.groupBy("doc_id").agg(
        (F.max(col("toxic").cast("int")) > 0).alias("toxic")
    )
    sample = sample_labelled_documents(
        select_unique_texts(docs), doc_labels.dropna(), max_documents, max_bytes
    )
    terms = _select_informative_terms(sample, max_terms)
    prior_weights = np.array([*terms.values()])
    term_ids = {term: term_id for term_id, term in enumerate(terms)}

    def encode_sentences(text: str) -> tuple[int, list[list[int]]]:
        sentences = map(terms_of, _SENTENCE.findall(text))
        encoded = [
            [term_ids[term] for term in tokens if term in term_ids]
            for tokens in sentences
        ]
        return len(encoded), list(filter(None, encoded))

    bag = map_text(
        encode_sentences, "struct<n_sentences:int, suspects:array<array<int>>>"
    ).alias("bag")
    bags = (
        sample.select("doc_id", "toxic", bag)
        .select("doc_id", "toxic", "bag.*")
        .toArrow()
    )
    params = _fit_noisy_or(bags.sort_by("doc_id"), prior_weights, penalty)
    *weights, log_prior, log_leak = params.tolist()
    term_weights = {
        term: weight for term, weight in zip(terms, weights, strict=True) if weight
    }
    return ToxicityModel(
        -math.expm1(-math.exp(log_leak)), term_weights, math.exp(log_prior)
    )


def terms_of(text: str) -> list[str]:
    """Return the distinct lower-cased words and their prefix stems, which match inflected forms."""
    words = _WORD.findall(text.lower())
    stems = [word[:_STEM_LENGTH] for word in words if len(word) > _STEM_LENGTH]
    return list(dict.fromkeys(words + stems))


def _odds(weight: float | np.ndarray, prior_odds: float) -> np.ndarray:
    return np.expm1(np.minimum(weight, _MAX_WEIGHT)) * prior_odds


def _select_informative_terms(sample: DataFrame, max_terms: int) -> dict[str, float]:
    """Return smoothed log odds ratios for the terms most significantly associated with toxicity.

    Texts are deduplicated before counting.
    """
    texts = sample.groupBy("text").agg(F.max("toxic").alias("toxic"))
    base_rate = min(texts.agg(avg(col("toxic").cast("int"))).first()[0] or 0, 0.5)
    if not base_rate:
        return {}
    terms = map_text(terms_of, "array<string>")
    term_stats = (
        texts.select("toxic", explode(terms).alias("term"))
        .groupBy("term")
        .agg(avg(col("toxic").cast("int")).alias("share"), count("*").alias("n_texts"))
    )
    toxic_rate = col("share")
    clean_llr = coalesce(
        (1 - toxic_rate) * log((1 - toxic_rate) / (1 - base_rate)), lit(0.0)
    )
    llr = col("n_texts") * (toxic_rate * log(toxic_rate / base_rate) + clean_llr)
    informative_terms = term_stats.filter(
        (toxic_rate > 1.5 * base_rate) & (llr >= _MIN_EVIDENCE)
    )
    odds_ratio = (col("n_texts") * toxic_rate / base_rate + _SMOOTHING_TEXTS) / (
        col("n_texts") * (1 - toxic_rate) / (1 - base_rate) + _SMOOTHING_TEXTS
    )
    top_terms = informative_terms.orderBy(llr.desc(), "term").limit(max_terms)
    return dict(sorted(top_terms.select("term", log(odds_ratio)).collect()))


def _fit_noisy_or(
    bags: pa.Table, prior_weights: np.ndarray, penalty: float
) -> np.ndarray:
    """Minimise the L2-regularised log loss using Rprop with early stopping.

    Each probability ``p`` is represented as its hazard ``-log(1 - p)``, which is additive under
    noisy-OR. Returns the term weights, followed by the log prior odds and the log leak hazard.

    The prior odds are bounded above by the document-level prior, and below by that prior divided by
    the mean sentence count. On separable labels they would otherwise shrink until no single term
    could make a sentence toxic.
    """
    candidates = bags["suspects"].combine_chunks()
    toxic = bags["toxic"].to_numpy()
    sentences = candidates.flatten()
    bag_ids = pc.list_parent_indices(candidates).to_numpy()
    term_ids = sentences.flatten().to_numpy()
    sentence_ids = pc.list_parent_indices(sentences).to_numpy()
    mean_sentences = max(pc.mean(bags["n_sentences"]).as_py() or 0, 1)
    n_terms = len(prior_weights)

    def compute_loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights = params[:-2]
        prior = math.exp(params[-2])
        leak = math.exp(params[-1])
        odds = _odds(
            np.bincount(sentence_ids, weights[term_ids], len(sentences)), prior
        )
        hazards = leak + np.bincount(bag_ids, np.log1p(odds), len(bags))
        scores = -np.expm1(-hazards)
        deviations = weights - prior_weights
        loss = (
            np.where(toxic, -np.log(scores), hazards).sum()
            + penalty / 2 * deviations @ deviations
        )
        grad_hazard = np.where(toxic, 1 - 1 / scores, 1.0)
        grad_odds = grad_hazard[bag_ids] / (1 + odds)
        grad_sum = grad_odds * (odds + prior)
        grad_weights = (
            np.bincount(term_ids, grad_sum[sentence_ids], n_terms)
            + penalty * deviations
        )
        return loss, np.append(
            grad_weights, [(grad_odds * odds).sum(), leak * grad_hazard.sum()]
        )

    low = np.append(
        np.zeros(n_terms), [math.log(_PRIOR_ODDS / mean_sentences), _LOG_LEAK_RANGE[0]]
    )
    high = np.append(
        np.full(n_terms, _MAX_WEIGHT), [math.log(_PRIOR_ODDS), _LOG_LEAK_RANGE[1]]
    )
    params = best_params = np.minimum(high, 0)
    steps = np.full(len(params), 0.1)
    prev_signs = np.zeros(len(params))
    best_loss, n_stalled = math.inf, 0
    while n_stalled < _EARLY_STOPPING_PATIENCE:
        loss, gradient = compute_loss_and_gradient(params)
        n_stalled = 0 if loss < best_loss - _TOLERANCE * (1 + loss) else n_stalled + 1
        if loss < best_loss:
            best_loss, best_params = loss, params
        signs = np.sign(gradient) * ((params > low) | (gradient < 0))
        sign_flipped = signs * prev_signs < 0
        same_sign = signs * prev_signs > 0
        steps = np.clip(
            steps * np.select([sign_flipped, same_sign], [0.5, 1.2], 1.0), 1e-4, 1.0
        )
        prev_signs = np.where(sign_flipped, 0, signs)
        params = np.clip(params - prev_signs * steps, low, high)
    return best_params
