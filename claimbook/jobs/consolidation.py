"""Build the consolidated claims from raw-zone archives."""

import logging
import posixpath

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col

from claimbook.operators import ingestion, star
from claimbook.operators.quality import build_coverage_aggregates
from claimbook.schemas import CONSOLIDATED_SCHEMA
from claimbook.session import run_concurrently
from claimbook.sinks.handover import csv_export
from claimbook.sources.archives import get_first_archive_per_folder, read_ledger_records
from claimbook.sources.unpacking import unpack_members
from claimbook.storage import materialize, save_metrics, save_table

log = logging.getLogger(__name__)


def consolidate(files: DataFrame, companies: DataFrame, output: str) -> DataFrame:
    """Select, clean and enrich the claims in each folder's archive in one pass, and return them.

    Overwrites the ``consolidated`` CSV export and three tables under ``output``: ``extract`` links
    each claim to its source record, ``file_report`` has each file's retained row count or error,
    and ``coverage`` has the ``unmatched`` and ``total`` claim counts.
    """
    spark = files.sparkSession
    company_lookup = star.build_company_lookup(companies)
    extract = ingestion.build_ledger_extract(
        read_ledger_records(get_first_archive_per_folder(files))
    )
    if not company_lookup.fits_broadcast(spark):
        extract = materialize(extract, "extract")
    enriched = save_table(
        star.enrich_ledger(extract, company_lookup), posixpath.join(output, "extract")
    )
    claims = read_claims(spark, output)

    def export_claims() -> None:
        coverage = Observation()
        observed = claims.observe(coverage, *build_coverage_aggregates())
        csv_export(
            star.select_consolidated_columns(observed),
            posixpath.join(output, "consolidated"),
        )
        save_metrics(spark, posixpath.join(output, "coverage"), **coverage.get)
        log.info("%(unmatched)d of %(total)d claims match no company", coverage.get)

    def write_file_report() -> None:
        report = ingestion.build_ingest_report(
            ingestion.count_records_per_file(enriched)
        )
        save_table(report, posixpath.join(output, "file_report"))

    run_concurrently(spark, export_claims, write_file_report)
    return star.select_consolidated_columns(claims)


def read_claims(spark: SparkSession, output: str) -> DataFrame:
    """Read the claims that :func:`consolidate` wrote under ``output``, with lineage columns."""
    extra_fields = (
        "kind string, matched boolean, path string, member string, record_no bigint"
    )
    reader = spark.read.schema(f"{CONSOLIDATED_SCHEMA}, {extra_fields}")
    return (
        reader.parquet(posixpath.join(output, "extract"))
        .filter("kind = 'claim'")
        .drop("kind")
    )


def inspect_archives(files: DataFrame, output: str) -> DataFrame:
    """Report on each ledger file and write records with extra fields to ``<output>/quarantine``."""
    relevant_records = ingestion.filter_relevant_records(
        read_ledger_records(get_first_archive_per_folder(files))
    )
    record_counts = materialize(
        ingestion.count_records_per_file(relevant_records), "tallies"
    )
    save_table(
        ingestion.get_skipped_records(record_counts),
        posixpath.join(output, "quarantine"),
    )
    return ingestion.build_ingest_report(record_counts)


def unpack_archives(files: DataFrame, output: str) -> DataFrame:
    """Unpack each folder's archive to ``<output>/files/<archive path>/<member>``.

    Returns the members with size and checksum, plus one row for each ``damaged`` archive. The
    result is also saved to the table ``<output>/members``.
    """
    members = unpack_members(
        get_first_archive_per_folder(files), posixpath.join(output, "files")
    )
    manifest = members.dropna(how="all", subset=["member", "error"])
    flagged = manifest.withColumn("damaged", col("error").isNotNull())
    return save_table(flagged, posixpath.join(output, "members"))
