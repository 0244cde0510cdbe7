"""Shared helpers for reading, sanitizing, deduplicating and sampling a corpus."""

import posixpath

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    crc32,
    lit,
    make_valid_utf8,
    max_by,
    octet_length,
    pmod,
    struct,
    xxhash64,
)

from claimbook.storage import materialize

_SAMPLE_HASH_RANGE = 1 << 40


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(posixpath.join(data_dir, f"{name}.parquet"))


def sanitized_text() -> Column:
    """Return ``text`` with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return coalesce(make_valid_utf8("text"), lit(""))


def select_unique_texts(docs: DataFrame) -> DataFrame:
    """Apply :func:`deduplicate_by_id` and select only ``doc_id`` and :func:`sanitized_text`."""
    return deduplicate_by_id(docs.select("doc_id", "text")).select(
        col("doc_id").cast("bigint"), sanitized_text().alias("text")
    )


def deduplicate_by_id(
    df: DataFrame, key: str = "doc_id", rank_by: tuple[str, ...] = ("text",)
) -> DataFrame:
    """Drop rows with a null ID and keep the row with the greatest ``rank_by`` values for each ID.

    If there are no duplicates, only the ID column is shuffled.
    """
    df = df.filter(col(key).isNotNull())
    if df.agg(count(key) == count_distinct(key)).first()[0]:
        return df
    top_row = max_by(struct("*"), struct(*rank_by))
    return df.groupBy(key).agg(top_row.alias("row")).select("row.*")


def assign_fold(doc_id: Column, n_folds: int) -> Column:
    """Assign a document to one of ``n_folds`` using the CRC-32 of its ID as a decimal string."""
    return crc32(doc_id.cast("string").cast("binary")) % n_folds


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, max_documents: int, max_bytes: int
) -> DataFrame:
    """Sample whole documents with their ``labels`` in ID hash order, up to a count or byte limit.

    Both inputs must have one row per ``doc_id``. All labelled documents are returned if they fit
    within both limits. Sampling is independent of partitioning and doesn't shuffle any text.
    """
    candidates = docs.select(
        "doc_id",
        pmod(xxhash64("doc_id"), lit(_SAMPLE_HASH_RANGE)).alias("lot"),
        octet_length("text").alias("n_bytes"),
    )
    candidates = materialize(
        candidates.join(labels, "doc_id").filter(col("n_bytes") <= max_bytes), "lots"
    )
    fraction = (2 * max_documents + 100) / max(candidates.count(), 1)
    top_candidates = (
        candidates.filter(col("lot") < fraction * _SAMPLE_HASH_RANGE)
        .orderBy("lot", "doc_id")
        .limit(max_documents)
    )
    cumulative_bytes = F.sum("n_bytes").over(Window.orderBy("lot", "doc_id"))
    sampled = top_candidates.withColumn("spent", cumulative_bytes).filter(
        col("spent") <= max_bytes
    )
    return materialize(
        docs.join(broadcast(sampled.select(labels.columns)), "doc_id"), "sample"
    )
