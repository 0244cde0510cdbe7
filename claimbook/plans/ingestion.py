"""Ingestion queries that build claims and reports from ``raw_archives`` and ``registry_files``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, length, lit

from claimbook.jobs import consolidation, end_to_end, registry
from claimbook.jobs.claim_store import ClaimStore
from claimbook.plans.inputs import restore_folder
from claimbook.session import run_concurrently
from claimbook.sinks.warehouse import generate_work_database_name
from claimbook.sources import archives, csv_files, registry_files
from claimbook.sources.files import list_files
from claimbook.sources.tables import read_table
from claimbook.storage import generate_work_path


def decode_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the registry files to text, detecting the encoding once per file."""
    return csv_files.decode_files(read_table(spark, data_dir, "registry_files"))


def resolve_registry_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each company attribute to its source column in each registry file."""
    files = read_table(spark, data_dir, "registry_files")
    return registry_files.resolve_columns(registry_files.read_registry_blocks(files))


def registry_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read raw records from the usable registry files, with source metadata."""
    files = read_table(spark, data_dir, "registry_files")
    return registry_files.read_registry_records(
        registry_files.read_registry_blocks(files)
    )


def load_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load one cleaned row per company from a folder of registry files."""
    files = list_files(spark, restore_folder(spark, data_dir, "registry_files"))
    return registry.load_registry(files, generate_work_path(spark, "registry"))


def archive_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first archive in each raw-zone folder, with its size in bytes."""
    n_bytes = length("content").cast("bigint").alias("n_bytes")
    sizes = read_table(spark, data_dir, "raw_archives").select("path", n_bytes)
    return archives.get_first_archive_per_folder(sizes).select(
        "folder", "path", "n_bytes"
    )


def archive_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each folder's archive and list its CSV files with size and checksum."""
    files = list_files(spark, restore_folder(spark, data_dir, "raw_archives"))
    return consolidation.unpack_archives(
        files, generate_work_path(spark, "unpacked")
    ).drop("error")


def scan_ledger_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read raw records from the zipped ledger files, with source metadata."""
    return archives.ledger_scan(
        archives.get_first_archive_per_folder(
            read_table(spark, data_dir, "raw_archives")
        )
    )


def ledger_header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List ledger column layouts and encodings per quarter to detect schema drift."""
    selected_archives = archives.get_first_archive_per_folder(
        read_table(spark, data_dir, "raw_archives")
    )
    return archives.header_layouts(selected_archives)


def ingest_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each ledger file's claim count or failure reason; quarantine malformed records."""
    files = read_table(spark, data_dir, "raw_archives")
    return consolidation.inspect_archives(
        files, generate_work_path(spark, "skipped")
    ).drop("error")


def consolidate_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the consolidated claims from a raw zone and a folder of registry files."""
    archive_listing, registry_listing = run_concurrently(
        spark,
        lambda: list_files(spark, restore_folder(spark, data_dir, "raw_archives")),
        lambda: list_files(spark, restore_folder(spark, data_dir, "registry_files")),
    )
    companies = registry.get_latest_companies(
        registry_files.read_registry_blocks(registry_listing)
    )
    return consolidation.consolidate(
        archive_listing, companies, generate_work_path(spark, "consolidation")
    )


def resume_consolidation(
    spark: SparkSession, data_dir: str, first_run_on: str = "2025-08-01"
) -> DataFrame:
    """Run an initial and an incremental load, then summarize the stored claims per folder."""
    files = read_table(spark, data_dir, "raw_archives")
    store = ClaimStore(spark, generate_work_path(spark, "claim-store"))
    landed_before_first_run = col("landed_at") < lit(first_run_on).cast("timestamp_ntz")
    store.update(files.filter(landed_before_first_run), run=1)
    store.update(files, run=2)
    claims = store.claims()
    totals = claims.groupBy("folder", "path", "loaded_in").agg(
        count("*").alias("n_rows"), F.sum("valor_despesa").cast("double").alias("total")
    )
    return totals.select("folder", "path", "n_rows", "total", "loaded_in")


def archives_to_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the end-to-end pipeline from the source files to the three standard reports."""
    return end_to_end.run_pipeline(
        spark,
        raw_zone=restore_folder(spark, data_dir, "raw_archives"),
        registry_folder=restore_folder(spark, data_dir, "registry_files"),
        output=generate_work_path(spark, "all-stages"),
        database=generate_work_database_name(),
    )
