from claimbook.llm.corpus import sample_labelled_documents, select_unique_texts
from tests.llm.corpora import make_documents, make_noisy_documents
from tests.support import assert_same_rows, get_plan


def test_selects_one_text_per_id(spark):
    assert_same_rows(
        select_unique_texts(make_noisy_documents(spark, [None, "b"])),
        [(0, ""), (1, "b")],
    )


def test_texts_with_unique_ids_are_not_shuffled(spark, capsys):
    assert "Exchange" not in get_plan(
        select_unique_texts(make_documents(spark, ["a", "a"])), capsys
    )


def test_invalid_bytes_read_as_replacement_characters(spark):
    # The corrupted text is synthetic test data.
    docs = spark.sql("SELECT 1 AS doc_id, CAST(X'61FF62' AS STRING) AS text")
    assert_same_rows(select_unique_texts(docs), [(1, "a�b")])


def test_sample_respects_limits_and_is_independent_of_partitioning(spark):
    docs = make_documents(spark, ["ten bytes."] * 600)
    labels = spark.range(100, 700).toDF("doc_id")
    assert sample_labelled_documents(docs, labels, 500, 5000).count() == 500
    assert sample_labelled_documents(docs, labels, 500, 125).count() == 12
    sample = sample_labelled_documents(docs, labels, 20, 5000)
    assert sample.count() == 20
    assert_same_rows(
        sample_labelled_documents(docs.repartition(7), labels, 20, 5000), sample
    )
