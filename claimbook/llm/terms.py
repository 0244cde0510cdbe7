"""Corpus term counts and per-document sums of term values.

Both scale to any vocabulary size. Only the most frequent terms are broadcast, up to a fixed byte
limit. The rest use a shuffle join, where their low frequency means there are no hot keys to cause
skew.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, floor, log2, octet_length

from claimbook.llm.batches import Batches, map_slices
from claimbook.storage import materialize

BROADCAST_BYTES = 16 << 20

_PENDING_BYTES = 16 << 20
_NUMBER_BYTES = 8


class Tokenizer(NamedTuple):
    """Splits an Arrow array of texts into per-text lists of terms of Spark type ``term_type``."""

    split: Callable[[pa.Array], pa.Array]
    term_type: str


def count_terms(texts: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Materialize ``term, n_all, n_training`` for every term in the ``text, training`` rows."""

    def merge_counts(tables: list[pa.Table]) -> list[pa.RecordBatch]:
        groups = pa.concat_tables(tables).group_by("term", use_threads=False)
        sums = groups.aggregate([("all", "sum"), ("training", "sum")])
        return sums.select(["term", "all_sum", "training_sum"]).to_batches()

    def compute_partial_counts(batches: Batches) -> Batches:
        pending: list[pa.Table] = []
        for batch in batches:
            terms, term_ids, lengths = _dictionary_encode(
                tokenizer.split(batch["text"])
            )
            is_training = np.repeat(
                batch["training"].to_numpy(zero_copy_only=False), lengths
            )
            counts = [
                np.bincount(ids, minlength=len(terms))
                for ids in (term_ids, term_ids[is_training])
            ]
            pending.append(pa.table([terms, *counts], ["term", "all", "training"]))
            if sum(table.nbytes for table in pending) > _PENDING_BYTES:
                yield from merge_counts(pending)
                pending = []
        if pending:
            yield from merge_counts(pending)

    schema = f"term {tokenizer.term_type}, all_sum bigint, training_sum bigint"
    partial_counts = map_slices(
        texts.select("text", "training"), compute_partial_counts, schema
    )
    totals = partial_counts.groupBy("term").agg(
        F.sum("all_sum").alias("n_all"), F.sum("training_sum").alias("n_training")
    )
    return materialize(totals, "term-counts")


def sum_over_terms(
    texts: DataFrame,
    tokenizer: Tokenizer,
    term_table: DataFrame,
    value_cols: Sequence[str],
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Return ``doc_id, n_terms`` and the sum of each of ``value_cols`` over the document's terms.

    ``term_table`` must have ``term, n_all`` and the value columns, as doubles, for every term in
    ``texts``.
    """
    frequent_terms = _collect_frequent_terms(term_table, value_cols, broadcast_bytes)
    broadcast_terms = texts.sparkSession.sparkContext.broadcast(frequent_terms)

    def compute_partial_sums(batches: Batches) -> Batches:
        for batch in batches:
            sums = _sum_frequent_terms(
                tokenizer.split(batch["text"]), broadcast_terms.value, value_cols
            )
            yield pa.record_batch({"doc_id": batch["doc_id"], **sums})

    schema = ", ".join(
        [
            f"doc_id bigint, n_terms bigint, rare array<{tokenizer.term_type}>",
            *(f"{name} double" for name in value_cols),
        ]
    )
    partial_sums = materialize(
        map_slices(texts.select("doc_id", "text"), compute_partial_sums, schema),
        "term-sums",
    )
    rare_terms = partial_sums.select("doc_id", explode("rare").alias("term")).join(
        term_table, "term"
    )
    combined = partial_sums.drop("rare").unionByName(
        rare_terms.select("doc_id", *value_cols), allowMissingColumns=True
    )
    return combined.groupBy("doc_id").agg(
        *(F.sum(name).alias(name) for name in ("n_terms", *value_cols))
    )


def _dictionary_encode(term_lists: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct terms, each occurrence's dictionary index, and the list lengths."""
    encoded = term_lists.flatten().dictionary_encode()
    lengths = pc.list_value_length(term_lists).to_numpy().astype(np.int64)
    return encoded.dictionary, encoded.indices.to_numpy(), lengths


def _sum_frequent_terms(
    term_lists: pa.Array, frequent_terms: pa.Table, value_cols: Sequence[str]
) -> dict:
    """Sum the values of each list's frequent terms, and return its other terms as ``rare``."""
    terms, term_ids, lengths = _dictionary_encode(term_lists)
    frequent_ids = pc.index_in(frequent_terms["term"], terms)
    matched_terms = frequent_terms.filter(frequent_ids.is_valid())
    frequent_ids = frequent_ids.drop_null().to_numpy()
    row_indices = np.repeat(np.arange(len(term_lists)), lengths)
    is_rare = np.ones(len(terms), bool)
    is_rare[frequent_ids] = False
    rare_positions = np.flatnonzero(is_rare[term_ids])
    offsets = np.searchsorted(
        row_indices[rare_positions], np.arange(len(term_lists) + 1)
    ).astype(np.int32)
    sums = {
        "n_terms": lengths,
        "rare": pa.ListArray.from_arrays(offsets, terms.take(term_ids[rare_positions])),
    }
    for name in value_cols:
        term_values = np.zeros(len(terms))
        term_values[frequent_ids] = matched_terms[name].to_numpy()
        sums[name] = np.bincount(
            row_indices, term_values[term_ids], len(term_lists)
        ).astype(np.float64)
    return sums


def _collect_frequent_terms(
    term_table: DataFrame, value_cols: Sequence[str], max_bytes: int
) -> pa.Table:
    """Collect the terms at or above the lowest power-of-two count cutoff that fits ``max_bytes``."""
    count_bucket = floor(log2("n_all"))
    n_bytes = octet_length(col("term").cast("string")) + _NUMBER_BYTES * (
        len(value_cols) + 1
    )
    sizes = dict(term_table.groupBy(count_bucket).agg(F.sum(n_bytes)).collect())
    selected_buckets = [
        cutoff
        for cutoff in sizes
        if sum(sizes[bucket] for bucket in sizes if bucket >= cutoff) <= max_bytes
    ]
    return (
        term_table.filter(count_bucket.isin(selected_buckets))
        .select("term", *value_cols)
        .toArrow()
        .combine_chunks()
    )
