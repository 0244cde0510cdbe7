import random

import duckdb
import pytest

from claimbook.llm import queries, repeats
from tests.llm import corpora
from tests.support import assert_same_rows


def reference_remove_repeats(texts, window):
    seen = set()
    for doc_id, text in enumerate(texts):
        words = (text or "").encode().split()
        ngrams = [tuple(words[i : i + window]) for i in range(len(words) - window + 1)]
        removed = {
            i + n
            for i, ngram in enumerate(ngrams)
            if ngram in seen
            for n in range(window)
        }
        seen.update(ngrams)
        starts, ends = (
            sorted(i for i in removed if i + step not in removed) for step in (-1, 1)
        )
        ranges = [(start, end + 1) for start, end in zip(starts, ends, strict=True)]
        cleaned = b" ".join(word for i, word in enumerate(words) if i not in removed)
        yield doc_id, len(words), len(removed), ranges, cleaned.decode()


def make_overlapping_texts(rng, n_texts):
    """Generate texts that mix new random words with passages copied from earlier texts."""
    texts = [corpora.make_unique_text("first", 700)]
    while len(texts) < n_texts:
        words = []
        for _ in range(rng.randint(1, 4)):
            source = rng.choice(texts)
            start = rng.choice([0, rng.randrange(len(source))])
            words += source[start : start + rng.choice([49, 50, 51, 90, 700])]
            words += corpora.make_unique_text(rng.random(), rng.choice([0, 1, 30]))
        texts.append(words)
    rng.shuffle(texts)
    return [rng.choice([" ", "\n", " \t"]).join(words) for words in texts]


@pytest.mark.parametrize("shard_bytes", [4000, 1 << 20])
def test_repeat_removal_matches_brute_force_reference(spark, as_at_scale, shard_bytes):
    periodic = ["la " * 70, "tra la " * 400, "la tra " * 60, "LA " * 70]
    texts = [
        *make_overlapping_texts(random.Random(shard_bytes), 120),
        *periodic,
        *corpora.EDGE_CASE_TEXTS,
    ]
    result = repeats.remove_repeated_passages(
        corpora.make_noisy_documents(spark, texts), shard_bytes=shard_bytes
    )
    assert_same_rows(result, list(reference_remove_repeats(texts, 50)))


@pytest.mark.parametrize("window", [1, 9])
def test_finds_dense_repeats_with_small_automaton_size_limit(
    spark, monkeypatch, window
):
    monkeypatch.setattr(repeats, "_AUTOMATON_BYTES", 200)
    rng = random.Random(window)
    texts = [
        " ".join(rng.choices(["a", "aa"], k=rng.randint(0, 40))) for _ in range(60)
    ]
    result = repeats.remove_repeated_passages(
        corpora.make_documents(spark, texts), window, shard_bytes=2000
    )
    assert_same_rows(result, list(reference_remove_repeats(texts, window)))


def test_shared_passage_yields_single_pattern(spark):
    passage = " ".join(corpora.make_unique_text("shared", 120))
    texts = [
        " ".join([*corpora.make_unique_text(n, n + 1), passage, f"end{n}"])
        for n in range(30)
    ]
    passages = repeats.find_repeated_passages(
        corpora.make_documents(spark, texts), window=50, n_shards=1
    )
    assert_same_rows(passages, [(0, 0, passage)])


def test_query_matches_reference_sql(spark, sample_texts, tmp_path):
    folder = corpora.write_documents(
        tmp_path, [*sample_texts, *corpora.EDGE_CASE_TEXTS[:7]]
    )
    with duckdb.connect() as connection:
        connection.read_parquet(f"{folder}/documents.parquet").create_view("documents")
        expected = connection.sql(queries.REPEATED_PASSAGES_SQL).fetchall()
    assert_same_rows(queries.repeated_passages(spark, folder), expected)


@pytest.mark.parametrize("texts", [[], [None, "too short", "too short"]])
def test_handles_empty_input_and_texts_shorter_than_window(spark, texts):
    result = repeats.remove_repeated_passages(corpora.make_documents(spark, texts))
    assert_same_rows(result, list(reference_remove_repeats(texts, 50)))
