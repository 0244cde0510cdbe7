import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, lit

from claimbook.llm import queries
from claimbook.llm.context_tree import compute_code_lengths
from claimbook.llm.unigrams import compute_unigram_scores
from tests.llm import corpora
from tests.support import assert_same_rows


def iter_bit_contexts(text, depth):
    data = b"\xff" * depth + (text or "").encode().lower() + b"\xff"
    for pos in range(depth, len(data)):
        bits = f"{data[pos]:08b}"
        yield from ((bits[:n], data[pos - depth : pos], int(bits[n])) for n in range(8))


def log_weighted_probability(counts, depth, level=0):
    """Recursively compute the context tree weighting log probability of (context, bit) counts."""
    zeros, ones = (
        sum(n for (_, bit), n in counts.items() if bit == value) for value in (0, 1)
    )
    log_kt = (
        math.lgamma(zeros + 0.5)
        + math.lgamma(ones + 0.5)
        - math.lgamma(zeros + ones + 1)
    )
    log_kt -= math.log(math.pi)
    if level == depth:
        return log_kt
    children = defaultdict(dict)
    for (context, bit), n in counts.items():
        children[context[-1 - level]][context, bit] = n
    log_split = sum(
        log_weighted_probability(child, depth, level + 1) for child in children.values()
    )
    return (
        max(log_kt, log_split)
        + math.log1p(math.exp(-abs(log_kt - log_split)))
        - math.log(2)
    )


def reference_log10_probability(text, training_texts, depth):
    """Sum, over all bits, the log10 ratio of the tree's probability with and without that bit."""
    trees = defaultdict(Counter)
    for training_text in training_texts:
        for prefix, context, bit in iter_bit_contexts(training_text, depth):
            trees[prefix][context, bit] += 1
    return sum(
        n * log_weighted_probability(trees[prefix] + Counter([(context, bit)]), depth)
        - n * log_weighted_probability(trees[prefix], depth)
        for (prefix, context, bit), n in Counter(iter_bit_contexts(text, depth)).items()
    ) / math.log(10)


def reference_unigram_scores(texts, is_training):
    tokenized = [[*(text or "").encode().lower().split(), None] for text in texts]
    counts = Counter(
        token
        for n, tokens in enumerate(tokenized)
        if is_training(n)
        for token in tokens
    )
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    return [
        (
            n,
            len(tokens),
            sum(token in counts for token in tokens),
            counts.total(),
            sum(math.log10((counts[token] + 0.1) / smoothed_total) for token in tokens),
        )
        for n, tokens in enumerate(tokenized)
    ]


@pytest.mark.parametrize(("depth", "broadcast_bytes"), [(0, 0), (2, 400), (4, 1 << 20)])
def test_code_lengths_match_context_tree_weighting_reference(
    spark, depth, broadcast_bytes
):
    texts = [
        "Abracadabra " * 30,
        "a cab, a bar",
        None,
        "a cab, a bar",
        "abra É 😀",
        "",
        "cadabra",
    ]
    result = compute_code_lengths(
        corpora.make_noisy_documents(spark, texts),
        col("doc_id") < 4,
        depth,
        broadcast_bytes,
    )
    scores = corpora.index_by_id(result)
    assert len(scores) == len(texts)
    for n, text in enumerate(texts):
        expected = reference_log10_probability(text, texts[:4], depth)
        n_bytes = len((text or "").encode())
        bits_per_byte = -expected / math.log10(2) / (n_bytes + 1)
        assert scores[n] == (
            n,
            n_bytes,
            pytest.approx(expected),
            pytest.approx(bits_per_byte),
        )


def test_query_matches_unigram_reference_and_ranks_prose_above_reversed_text(
    spark, sample_texts, tmp_path
):
    texts = [*sample_texts, *corpora.EDGE_CASE_TEXTS, "END end"]
    prose_id, reversed_id = [
        n for n in range(len(sample_texts)) if corpora.assign_fold(n, 10) == 0
    ][:2]
    texts[reversed_id] = texts[prose_id][::-1]
    scores = corpora.index_by_id(
        queries.language_model_scores(spark, corpora.write_documents(tmp_path, texts))
    )
    assert all(
        row.held_out == (corpora.assign_fold(n, 10) == 0) and row.score < 0
        for n, row in scores.items()
    )
    expected = reference_unigram_scores(texts, lambda n: corpora.assign_fold(n, 10))
    assert_same_rows([(row.doc_id, *row[2:6]) for row in scores.values()], expected)
    assert 2 * scores[prose_id].bits_per_byte < scores[reversed_id].bits_per_byte


def test_unigram_scores_match_reference_when_rare_words_are_not_broadcast(
    spark, sample_texts, as_at_scale
):
    texts = sample_texts[:30]
    result = compute_unigram_scores(
        corpora.make_noisy_documents(spark, texts),
        col("doc_id") > 4,
        broadcast_bytes=2000,
    )
    assert_same_rows(result, reference_unigram_scores(texts, lambda n: n > 4))


def test_handles_empty_training_set_and_empty_input(spark):
    untrained = compute_code_lengths(
        corpora.make_documents(spark, ["abc"]), lit(False), depth=1
    )
    assert untrained.first().bits_per_byte == pytest.approx(8)
    empty_docs = corpora.make_documents(spark, [])
    assert compute_code_lengths(empty_docs, lit(True), depth=1).isEmpty()
    assert compute_unigram_scores(empty_docs, lit(True)).isEmpty()
