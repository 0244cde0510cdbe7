import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException

from claimbook.llm import pieces, queries
from tests.llm import corpora
from tests.support import assert_same_rows, make_df

TEXTS = (
    st.text() | st.text(" ▁\nathe=é漢😀", max_size=150) | st.text("ter ", min_size=60)
)


@pytest.fixture(scope="module")
def vocabulary():
    return pieces.Vocabulary.load()


def test_query_matches_sentencepiece(spark, vocabulary, sample_texts, tmp_path):
    texts = [
        *sample_texts,
        *corpora.EDGE_CASE_TEXTS,
        " " * 1000,
        "<s> <unk> <0x41>",
        "a▁b",
        "",
        "",
    ]
    reference_tokenizer = vocabulary.library
    encoded = [reference_tokenizer.encode(text or "") for text in texts]
    assert_same_rows(
        queries.piece_round_trip(spark, corpora.write_documents(tmp_path, texts)),
        [
            (
                doc_id,
                len(ids),
                corpora.sha256(",".join(map(str, ids))),
                corpora.sha256(reference_tokenizer.decode(ids)),
            )
            for doc_id, ids in enumerate(encoded)
        ],
    )


@settings(deadline=None, max_examples=300)
@given(st.lists(TEXTS, min_size=1, max_size=4))
def test_batch_encode_matches_sentencepiece(vocabulary, texts):
    assert [
        ids.tolist() for ids in vocabulary.encode(texts)
    ] == vocabulary.library.encode(texts)


@settings(deadline=None, max_examples=500)
@given(
    st.lists(
        st.integers(0, 2) | st.integers(0, 280) | st.integers(0, 31_999), max_size=8
    )
)
def test_decode_matches_sentencepiece(vocabulary, ids):
    assert vocabulary.decode(np.array(ids, int)) == vocabulary.library.decode(ids)


def test_stored_ids_decode_to_original_text(spark):
    texts = ["  Olá,\tmundo 😀\n", None]
    decoded = pieces.decode(pieces.encode(corpora.make_documents(spark, texts)))
    assert_same_rows(decoded, [(0, texts[0]), (1, "")])
    edge_cases = make_df(
        spark, "doc_id long, ids array<int>", [(0, None), (1, [1, None, 264, 2])]
    )
    assert_same_rows(pieces.decode(edge_cases), [(0, ""), (1, "a")])


def test_sentencepiece_mismatch_fails_job(spark, monkeypatch):
    faulty_vocabulary = pieces.Vocabulary.load()
    faulty_vocabulary.encode = lambda texts: [np.array([5], np.int32) for _ in texts]
    monkeypatch.setattr(pieces.Vocabulary, "load", lambda path: faulty_vocabulary)
    with pytest.raises(PythonException, match="encodes document 0 differently"):
        pieces.encode(corpora.make_documents(spark, ["text"])).collect()


def test_handles_noisy_and_empty_input(spark):
    result = pieces.encode(corpora.make_noisy_documents(spark, ["a"]))
    assert_same_rows(result, [(0, [264]), (0, [264]), (0, []), (None, [264])])
    assert pieces.encode(corpora.make_documents(spark, [])).isEmpty()
