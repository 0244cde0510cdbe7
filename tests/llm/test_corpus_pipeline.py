import pytest

import corpus_pipeline
from claimbook.llm import pieces
from tests.llm import corpora
from tests.support import assert_same_rows

N_BASE_DOCS = 40
BENCHMARK_PASSAGE = " ".join(corpora.make_unique_text("benchmark", 20))


def make_text(seed):
    return " ".join(corpora.make_unique_text(seed, 30)) + "."


# The insult and the credential are synthetic test data.
TEXTS = {
    **{n: make_text(n) + " You blockhead!" * (n % 2) for n in range(N_BASE_DOCS)},
    50: make_text(0),
    51: f"{make_text(51)} {BENCHMARK_PASSAGE}",
    52: None,
    53: "",
    54: "la " * 40_000,
    55: "Use password=not-a-real-one here",
}
EXPECTED_TEXTS = {
    **{n: TEXTS[n] for n in (*range(0, N_BASE_DOCS, 2), 52, 54)},
    55: "Use [ASSIGN] here",
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return corpora.write_tables(
        tmp_path_factory.mktemp("corpus"),
        documents={"doc_id": list(TEXTS), "text": list(TEXTS.values())},
        labels={
            "doc_id": range(N_BASE_DOCS),
            "toxic": [n % 2 for n in range(N_BASE_DOCS)],
        },
        benchmark={"item_id": [1], "text": [BENCHMARK_PASSAGE]},
    )


def test_pipeline_returns_token_ids_of_cleaned_texts(spark, folder):
    decoded = pieces.decode(corpus_pipeline.run(spark, folder))
    assert_same_rows(
        decoded, [(doc_id, text or "") for doc_id, text in EXPECTED_TEXTS.items()]
    )


@pytest.mark.parametrize(
    ("stage", "dropped"),
    [
        (corpus_pipeline.drop_toxic, range(1, N_BASE_DOCS, 2)),
        (corpus_pipeline.drop_near_duplicates, [50, 53]),
        (corpus_pipeline.drop_contaminated, [51]),
        (corpus_pipeline.redact_secrets, []),
    ],
)
def test_stage_drops_only_expected_documents_and_preserves_columns(
    spark, folder, stage, dropped
):
    docs = corpora.make_noisy_documents(spark, TEXTS).selectExpr(
        "CAST(NULL AS STRING) AS lang", "*"
    )
    result = stage(spark, docs, folder)
    assert result.dtypes == docs.dtypes
    rows = result.collect()
    assert sorted(row.doc_id for row in rows) == sorted(TEXTS.keys() - dropped)
    assert {value for row in rows for value in row[3:]} == {"clash"}


def test_all_stages_handle_empty_input(spark, folder):
    docs = corpora.make_documents(spark, [])
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, folder)
    assert docs.isEmpty()
