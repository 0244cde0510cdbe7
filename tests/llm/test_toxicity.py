import math

import pyarrow.parquet as pq
import pytest

from claimbook.llm import queries
from claimbook.llm.toxicity import (
    ToxicityModel,
    drop_toxic,
    fit_toxicity,
    score_toxicity,
)
from tests.llm import corpora
from tests.support import assert_same_rows, make_df

LABELS_SCHEMA = "doc_id bigint, toxic int"
# The insults are synthetic test data.
INSULT = "You utter Blockhead!"
MODEL = ToxicityModel(0.01, {"blockhead": math.log(82), "hmm": math.log(2)})


def sentences(seed, count):
    return [
        " ".join(corpora.make_unique_text(f"{seed}/{i}", 6)) + "." for i in range(count)
    ]


def test_document_score_is_noisy_or_of_sentence_scores():
    score, toxic_spans = MODEL.judge(f"Fine. {INSULT}\nHmm again")
    assert score == pytest.approx(1 - (1 - 0.01) * (1 - 0.9) * (1 - 0.1))
    assert toxic_spans == [(6, 6 + len(INSULT), pytest.approx(0.9))]


@pytest.mark.parametrize("n_calm", [11, 27, 999, 6000])
def test_benign_sentences_do_not_dilute_score(n_calm):
    assert MODEL.judge(INSULT + " Fine." * n_calm) == MODEL.judge(INSULT)


def test_low_scoring_sentences_and_repeated_words_do_not_accumulate():
    model = ToxicityModel(0.01, {"hmm": 0.2})
    for text in ("Hmm. " * 6000, "hmm " * 6000):
        assert model.judge(text) == (pytest.approx(0.01), [])


def test_learns_toxic_sentences_from_document_labels(spark):
    endings = [INSULT, "You utter delight!", "", ""]
    texts = [" ".join([*sentences(i, 1 + i % 9), endings[i % 4]]) for i in range(120)]
    labels = [(i, int(i % 4 == 0)) for i in range(120)]
    edge_case_labels = [(0, 0), (1, None), (None, 1), (120, 1), (121, 1), (999, 1)]
    docs = corpora.make_noisy_documents(spark, [*texts, *corpora.EDGE_CASE_TEXTS])
    model = fit_toxicity(docs, make_df(spark, LABELS_SCHEMA, labels + edge_case_labels))

    benign = " ".join(sentences("long", 3000))
    unseen = [
        f"{benign} What a blockhead. {benign}",
        f"{benign} You utter delight!",
        *corpora.EDGE_CASE_TEXTS,
    ]
    scored = corpora.index_by_id(
        score_toxicity(corpora.make_documents(spark, unseen), model)
    )
    assert [doc_id for doc_id, row in scored.items() if row.toxic or row.sentences] == [
        0
    ]
    assert [unseen[0][span.start : span.end] for span in scored[0].sentences] == [
        "What a blockhead."
    ]


def test_held_out_recall_and_precision_meet_thresholds(spark, sample_root):
    sample_dir = sample_root / "sf0.1"
    scored = corpora.index_by_id(queries.toxicity_scores(spark, str(sample_dir)))
    assert all(
        row.held_out == (corpora.assign_fold(doc_id, 3) == 1)
        for doc_id, row in scored.items()
    )
    assert all(
        row.predicted == (row.score >= 0.7) and 0 <= row.score <= 1
        for row in scored.values()
    )
    labels = pq.read_table(sample_dir / "labels.parquet").to_pylist()
    labeled_rows = [(label["toxic"], scored[label["doc_id"]]) for label in labels]
    outcomes = [(toxic, row.predicted) for toxic, row in labeled_rows if row.held_out]
    true_pos, false_neg, false_pos = (
        outcomes.count(case) for case in ((1, 1), (1, 0), (0, 1))
    )
    assert true_pos >= 0.9 * (true_pos + false_neg) and true_pos >= 0.95 * (
        true_pos + false_pos
    )


def test_held_out_labels_do_not_leak_into_training(spark, sample_root, tmp_path):
    sample_dir = sample_root / "sf0.01"
    labels = pq.read_table(sample_dir / "labels.parquet").to_pydict()
    pairs = zip(labels["doc_id"], labels["toxic"], strict=True)
    labels["toxic"] = [
        toxic ^ (corpora.assign_fold(doc_id, 3) == 1) for doc_id, toxic in pairs
    ]
    flipped_dir = corpora.write_tables(
        tmp_path,
        labels=labels,
        documents=pq.read_table(sample_dir / "documents.parquet"),
    )
    assert queries.train_toxicity_model(
        spark, flipped_dir
    ) == queries.train_toxicity_model(spark, str(sample_dir))


@pytest.mark.parametrize(("label", "toxic"), [(None, False), (0, False), (1, True)])
def test_single_class_labels_give_constant_prediction(spark, label, toxic):
    docs = corpora.make_documents(spark, [f"{INSULT} {i}" for i in range(20)])
    model = fit_toxicity(
        docs, make_df(spark, LABELS_SCHEMA, [(i, label) for i in range(20)])
    )
    assert {row.toxic for row in score_toxicity(docs, model).collect()} == {toxic}


def test_handles_noisy_and_empty_input(spark):
    docs = corpora.make_noisy_documents(spark, ["", INSULT])
    empty_docs = corpora.make_documents(spark, [])
    predictions = score_toxicity(docs, MODEL).select("doc_id", "toxic")
    assert_same_rows(
        predictions, [(0, False), (1, True), (1, True), (1, False), (None, True)]
    )
    assert_same_rows(drop_toxic(docs, MODEL), docs.filter("text IS NULL OR text = ''"))
    assert score_toxicity(
        empty_docs, fit_toxicity(empty_docs, make_df(spark, LABELS_SCHEMA, []))
    ).isEmpty()
