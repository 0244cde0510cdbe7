"""Load the published registry files."""

import logging
import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from claimbook import schemas
from claimbook.operators.registry import dedupe_registry
from claimbook.session import run_concurrently
from claimbook.sources.registry_files import (
    HEADER_RULES,
    read_registry_blocks,
    read_registry_records,
)
from claimbook.storage import materialize, save_metrics, save_table

log = logging.getLogger(__name__)


def get_latest_companies(blocks: DataFrame) -> DataFrame:
    """Return the last record for each company key, ordered by file path and record number."""
    companies = dedupe_registry(
        read_registry_records(blocks), order=("path", "record_no")
    )
    return companies.select(*schemas.COMPANY_COLUMNS)


def load_registry(files: DataFrame, output: str) -> DataFrame:
    """Load the listed registry files, detecting the header and encoding of each.

    Writes three tables under ``output``: ``companies`` (also returned), ``load_report`` with the
    company count, and ``unusable_files`` with the files that are missing a key, tax ID or name
    column or that have an ``error``.
    """
    spark = files.sparkSession
    blocks = materialize(read_registry_blocks(files), "registry-blocks")

    def save_companies() -> DataFrame:
        companies = save_table(
            get_latest_companies(blocks), posixpath.join(output, "companies")
        )
        n_companies = companies.count()
        save_metrics(
            spark, posixpath.join(output, "load_report"), n_companies=n_companies
        )
        log.info("%d companies loaded", n_companies)
        return companies

    def save_unusable_files() -> None:
        invalid_blocks = blocks.filter(~col("usable") | col("error").isNotNull())
        report = invalid_blocks.select("path", *HEADER_RULES, "error").distinct()
        save_table(report, posixpath.join(output, "unusable_files"))

    return run_concurrently(spark, save_companies, save_unusable_files)[0]


def read_companies(spark: SparkSession, registry_path: str) -> DataFrame:
    """Read the companies table that :func:`load_registry` wrote under ``registry_path``."""
    return spark.read.schema(schemas.COMPANIES_SCHEMA).parquet(
        posixpath.join(registry_path, "companies")
    )
