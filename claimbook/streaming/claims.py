"""Streaming jobs that append claims to a table with exactly-once semantics."""

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, sha2, struct, to_json, unhex

from claimbook import schemas
from claimbook.operators import ingestion, star
from claimbook.operators.ledger import extract_claims
from claimbook.operators.quality import CLAIM_DEDUPE_KEYS, build_coverage_aggregates
from claimbook.sinks.versioned import VersionedTable
from claimbook.sources.archives import OK, filter_archive_files, read_ledger_records
from claimbook.streaming.job import StreamJob
from claimbook.streaming.sources import MANIFEST, FileManifest


def build_archive_claims_job(
    spark: SparkSession, raw_zone: str, folder: str, files_per_batch: int = 1000
) -> StreamJob:
    """Build a job that ingests every raw zone archive on arrival, not just the first per folder.

    Maintains ``claims``, and ``problems`` with the corrupt archives and unusable members. Both are
    derived from the same stored extract, so they are always consistent.
    """
    manifest = FileManifest(
        spark, raw_zone, posixpath.join(folder, MANIFEST), files_per_batch
    )
    extracts = VersionedTable(
        spark, posixpath.join(folder, "extracts"), ingestion.EXTRACT_SCHEMA
    )

    def write_batch(archives: DataFrame, batch_id: int) -> None:
        extracts.commit(
            ingestion.build_ledger_extract(read_ledger_records(archives)), batch_id
        )

    def read_problems() -> DataFrame:
        failures = extracts.read().filter(col("status") != OK)
        return failures.select("path", "member", "status", "error").distinct()

    return StreamJob(
        filter_archive_files(manifest.stream()),
        folder,
        write_batch,
        poll=manifest.enter_new_files,
        claims=lambda: ingestion.get_extracted_claims(extracts.read()),
        problems=read_problems,
    )


def consolidated_claims(
    ledger: DataFrame, companies: DataFrame, folder: str
) -> StreamJob:
    """Build a job that extracts and cleans streamed claims and joins them to static company data.

    Maintains ``claims``, and ``coverage`` with each batch's unmatched and total claim counts.
    """
    spark = ledger.sparkSession
    company_lookup = star.build_company_lookup(companies)
    claims = VersionedTable(
        spark,
        posixpath.join(folder, "claims"),
        f"row_id bigint, matched boolean, {schemas.CONSOLIDATED_SCHEMA}",
    )
    coverage = VersionedTable(
        spark, posixpath.join(folder, "coverage"), "unmatched bigint, total bigint"
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        enriched = star.enrich_ledger(batch, company_lookup)
        claims.commit(
            star.select_consolidated_columns(enriched, "row_id", "matched"), batch_id
        )
        coverage.commit(
            claims.read([batch_id]).agg(*build_coverage_aggregates()), batch_id
        )

    return StreamJob(
        extract_claims(ledger).select("row_id", *schemas.FACT_COLUMNS),
        folder,
        write_batch,
        claims=lambda: claims.read().drop("matched"),
        coverage=lambda: coverage.read(version_as="batch_id"),
    )


def distinct_claims(ledger: DataFrame, folder: str) -> StreamJob:
    """Build a job that appends deduplicated claims to ``claims``, however late duplicates arrive.

    The state store holds a 32-byte digest per claim, regardless of its description's length.
    """
    spark = ledger.sparkSession
    claim_keys = extract_claims(ledger).select(*CLAIM_DEDUPE_KEYS)
    digest = unhex(sha2(to_json(struct(*CLAIM_DEDUPE_KEYS)), 256))
    deduplicated = (
        claim_keys.withColumn("digest", digest)
        .dropDuplicates(["digest"])
        .drop("digest")
    )
    claims = VersionedTable(spark, posixpath.join(folder, "claims"), claim_keys.schema)
    return StreamJob(deduplicated, folder, claims.commit, claims=claims.read)
