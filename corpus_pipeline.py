"""Pipeline that cleans and tokenizes a training corpus, with stages defined in execution order.

Each stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing
the ``documents``, ``labels`` and ``benchmark`` tables. All stages except the last preserve their
input columns, regardless of column names.

Every stage first drops rows with a null ``doc_id`` and deduplicates by ``doc_id``, keeping the
maximum text. Null and empty texts count as clean, but are near duplicates of each other. Nulls in
other columns pass through, long texts are not truncated, and empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from claimbook.llm import (
    decontamination,
    pieces,
    queries,
    secret_scan,
    simhash,
    spans,
    toxicity,
)
from claimbook.llm.corpus import deduplicate_by_id, read_corpus_table
from claimbook.session import build_session
from claimbook.storage import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the ``labels`` table."""
    return toxicity.drop_toxic(
        deduplicate_by_id(docs), queries.train_toxicity_model(spark, sf_dir)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest ``doc_id`` in each connected component of SimHash near duplicates."""
    docs = deduplicate_by_id(docs)
    components = simhash.find_near_duplicates(docs, shingle_words=3, radius=2)
    return _drop_rejected(docs, components.filter(col("doc_id") != col("component_id")))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from the ``benchmark`` table."""
    docs = deduplicate_by_id(docs)
    benchmark = read_corpus_table(spark, sf_dir, "benchmark")
    return _drop_rejected(docs, decontamination.find_overlaps(docs, benchmark))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a placeholder naming its kind, keeping all documents."""
    docs = deduplicate_by_id(docs)
    return spans.redact(docs, secret_scan.find_secrets(docs))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token ``ids``, token count and digests of the ids and decoded text."""
    return queries.with_piece_digests(
        pieces.encode(deduplicate_by_id(docs), decoded=True)
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("secret_scans", redact_secrets),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def _drop_rejected(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    rejected_ids = materialize(rejected.select("doc_id"), "rejected")
    return docs.join(
        rejected_ids, docs["doc_id"] == rejected_ids["doc_id"], "left_anti"
    )


def main() -> None:
    parser = argparse.ArgumentParser(description="Clean and tokenize a corpus.")
    parser.add_argument(
        "tables", help="folder with the documents, labels and benchmark tables"
    )
    parser.add_argument("output", help="new folder for the token ids")
    args = parser.parse_args()
    run(build_session(), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
