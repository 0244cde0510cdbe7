"""End-to-end pipeline: registry, consolidation, summary, warehouse and reports."""

import logging
import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, count, xxhash64

from claimbook import storage
from claimbook.jobs.consolidation import consolidate, read_claims
from claimbook.jobs.registry import load_registry, read_companies
from claimbook.jobs.summary import VALIDATION_REPORT, ClaimTotals
from claimbook.jobs.warehouse import load_claims, load_summary
from claimbook.operators.ingestion import LINEAGE_COLUMNS
from claimbook.operators.ledger import markers_to_null
from claimbook.operators.quality import count_table_rows
from claimbook.operators.reports import (
    DEFAULT_OPTIONS,
    ReportOptions,
    build_report_lines,
)
from claimbook.session import run_concurrently
from claimbook.sinks.warehouse import (
    COMPANIES_TABLE,
    FACTS_TABLE,
    TABLE_SCHEMAS,
    Warehouse,
)
from claimbook.sources.files import list_files

log = logging.getLogger(__name__)


def run_pipeline(
    spark: SparkSession,
    raw_zone: str,
    registry_folder: str,
    output: str,
    database: str,
    options: ReportOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Run all stages on the two input directories and return reports built from the warehouse.

    Writes the ``registry``, the ``consolidated`` and ``summary`` CSV exports, the ``warehouse``,
    and the ``file_report``, ``coverage``, ``validation_report`` and ``row_counts`` tables under
    ``output``. Downstream stages read the claims from Parquet instead of reparsing the CSV export.

    Completed stages are recorded in ``<output>/progress.txt``. A rerun on the same input files
    resumes after the last completed stage; if any file has changed, all stages run again.
    """
    archives, registry_files = run_concurrently(
        spark,
        lambda: list_files(spark, raw_zone),
        lambda: list_files(spark, registry_folder),
    )
    registry_path, summary_path, progress_path = (
        posixpath.join(output, name) for name in ("registry", "summary", "progress.txt")
    )
    warehouse = Warehouse(spark, database, posixpath.join(output, "warehouse"))
    warehouse.create_tables()

    def read_normalized_claims() -> DataFrame:
        return markers_to_null(read_claims(spark, output))

    def summarize() -> None:
        ClaimTotals(read_normalized_claims()).publish(
            summary_path, posixpath.join(output, VALIDATION_REPORT)
        )

    def load_warehouse() -> None:
        run_concurrently(
            spark,
            lambda: load_claims(warehouse, read_normalized_claims(), LINEAGE_COLUMNS),
            lambda: load_summary(warehouse, summary_path),
        )

    def count_rows() -> None:
        tables = {table: warehouse.read(table) for table in TABLE_SCHEMAS}
        counts = count_table_rows(
            {"registry": read_companies(spark, registry_path), **tables}
        )
        saved_counts = storage.save_table(counts, posixpath.join(output, "row_counts"))
        log.info("Rows per table: %s", dict(saved_counts.collect()))

    stages = {
        "registry": lambda: load_registry(registry_files, registry_path),
        "consolidation": lambda: consolidate(
            archives, read_companies(spark, registry_path), output
        ),
        "summary": summarize,
        "warehouse": load_warehouse,
        "counts": count_rows,
    }
    fingerprint_header = (
        f"inputs {_fingerprint_files(archives.unionByName(registry_files))}"
    )
    progress_lines = (
        storage.read_control_file(spark, progress_path) or ""
    ).splitlines()
    if progress_lines[:1] != [fingerprint_header]:
        progress_lines = [fingerprint_header]
        storage.write_control_file(spark, progress_path, fingerprint_header)
    for name, run_stage in stages.items():
        if name in progress_lines:
            log.info("Stage %s was finished by an earlier run", name)
            continue
        run_stage()
        progress_lines.append(name)
        storage.write_control_file(spark, progress_path, "\n".join(progress_lines))
    return build_report_lines(
        warehouse.read(FACTS_TABLE), warehouse.read(COMPANIES_TABLE), options
    )


def _fingerprint_files(files: DataFrame) -> str:
    """Return a fingerprint that changes when a listed file is added, removed or modified."""
    checksum_expr = bit_xor(xxhash64("uri", "n_bytes", "modified_ns"))
    n_files, checksum = files.agg(count("*"), checksum_expr).first()
    return f"{n_files}:{checksum}"
