"""A smoothed unigram model, used as a baseline for more complex language models."""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, log10

from claimbook.llm.corpus import select_unique_texts
from claimbook.llm.terms import BROADCAST_BYTES, Tokenizer, count_terms, sum_over_terms

# Words are lower-cased, so this can't collide with a real token.
_END_TOKEN = "END"


def compute_unigram_scores(
    docs: DataFrame,
    training: Column,
    smoothing: float = 0.1,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Return ``doc_id, n_tokens, n_known, train_tokens, log10_probability`` for all documents.

    Text is split on ASCII whitespace, with A-Z lower-cased and an end token appended. ``training``
    is a predicate on ``doc_id`` that selects the training set. Given ``N`` training tokens and a
    vocabulary of size ``V``, a token with training count ``c`` has probability
    ``(c + smoothing) / (N + smoothing * (V + 1))``.

    Edge-case rows are handled as in :func:`claimbook.llm.context_tree.compute_code_lengths`.
    """
    texts = select_unique_texts(docs)
    tokenizer = Tokenizer(_tokenize, "string")
    counts = count_terms(
        texts.withColumn("training", training.eqNullSafe(True)), tokenizer
    )
    train_count = col("n_training")
    n_tokens, vocab_size = counts.agg(
        coalesce(F.sum(train_count), lit(0)), count_if(train_count > 0)
    ).first()
    probability = (train_count + smoothing) / (n_tokens + smoothing * (vocab_size + 1))
    values = {
        "log10_probability": log10(probability),
        "n_known": (train_count > 0).cast("double"),
    }
    sums = sum_over_terms(
        texts, tokenizer, counts.withColumns(values), [*values], broadcast_bytes
    )
    return sums.select(
        "doc_id",
        col("n_terms").alias("n_tokens"),
        col("n_known").cast("bigint"),
        lit(n_tokens).cast("bigint").alias("train_tokens"),
        "log10_probability",
    )


def _tokenize(texts: pa.Array) -> pa.Array:
    with_end_token = pc.binary_join_element_wise(pc.ascii_lower(texts), _END_TOKEN, " ")
    return pc.ascii_split_whitespace(pc.ascii_ltrim_whitespace(with_end_token))
