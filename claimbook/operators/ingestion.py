"""Extract claims and per-file ingestion statistics in a single pass over the archives."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, isnotnull, lit, max_by, when

from claimbook.functions.text import is_claim
from claimbook.operators.ledger import clean_fields
from claimbook.schemas import FACT_COLUMNS, FACTS_SCHEMA

LINEAGE_COLUMNS = ("path", "member", "record_no")
EXTRACT_SCHEMA = (
    "kind string, folder string, path string, member string, record_no bigint, status string, "
    f"error string, {FACTS_SCHEMA}, record string"
)


def filter_relevant_records(records: DataFrame) -> DataFrame:
    """Keep the ledger records needed downstream, so that archives are decompressed only once.

    These are the claims, records with too many fields (with their raw ``record``) and the last row
    of each block, which carries the file's status and record count. ``kind`` identifies the record
    type.
    """
    kind = (
        when(col("is_overlong"), "skipped")
        .when(is_claim(col("descricao")), "claim")
        .when(col("ends_block"), "tally")
    )
    raw_record = when(col("is_overlong"), col("record"))
    return records.withColumns({"kind": kind, "record": raw_record}).dropna(
        subset="kind"
    )


def build_ledger_extract(records: DataFrame) -> DataFrame:
    """Clean the output of :func:`filter_relevant_records` and project to :data:`EXTRACT_SCHEMA`."""
    cleaned = clean_fields(filter_relevant_records(records))
    return cleaned.select(
        "kind", "folder", *LINEAGE_COLUMNS, "status", "error", *FACT_COLUMNS, "record"
    )


def get_extracted_claims(extract: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the claims in an extract with their lineage columns and any ``extra_columns``."""
    return extract.filter(col("kind") == "claim").select(
        *LINEAGE_COLUMNS, *FACT_COLUMNS, *extra_columns
    )


def count_records_per_file(relevant_records: DataFrame) -> DataFrame:
    """Compute record counts per file, keeping a separate row for each skipped record."""
    is_skipped = col("kind") == "skipped"
    skipped_record_no = when(is_skipped, col("record_no")).alias("record_no")
    return relevant_records.groupBy(
        "path", "member", "status", "error", skipped_record_no, "record"
    ).agg(
        coalesce(F.max("record_no"), lit(0)).alias("n_records"),
        count_if(is_skipped).alias("n_skipped"),
        count_if(col("kind") == "claim").alias("kept_rows"),
    )


def get_skipped_records(record_counts: DataFrame) -> DataFrame:
    """Return the raw records that had more fields than their header."""
    return record_counts.filter(col("n_skipped") > 0).select(*LINEAGE_COLUMNS, "record")


def build_ingest_report(record_counts: DataFrame) -> DataFrame:
    """Report each file's status, error, and total, skipped and kept record counts."""
    return record_counts.groupBy("path", "member").agg(
        max_by("status", isnotnull("error")).alias("status"),
        F.max("error").alias("error"),
        F.max("n_records").alias("n_records"),
        F.sum("n_skipped").alias("n_skipped"),
        F.sum("kept_rows").alias("kept_rows"),
    )
