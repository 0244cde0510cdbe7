"""Load and maintain the warehouse tables."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    struct,
    when,
)

from claimbook import schemas, storage
from claimbook.functions.identifiers import VALID, tax_id_status
from claimbook.operators import star
from claimbook.operators.registry import merge_companies
from claimbook.session import run_concurrently
from claimbook.sinks.handover import FILE_ORDER, read_staged_csv
from claimbook.sinks.versioned import VersionedTable
from claimbook.sinks.warehouse import (
    COMPANIES_TABLE,
    FACTS_TABLE,
    PERIOD_COLUMNS,
    SUMMARY_TABLE,
    Warehouse,
    read_facts,
    replace_periods,
)

log = logging.getLogger(__name__)

# Each CSV file is read by a single task. Up to this size, it has no more rows than a Parquet split.
_MOST_CSV_BYTES_PER_TASK = 256 << 20


def load_tables(warehouse: Warehouse, consolidated_csv: str, summary_csv: str) -> None:
    """Overwrite the warehouse tables from the two CSV exports, creating any missing tables.

    A company's attributes come from its first row, ordered by filename and position in the file.
    If an export is missing, only its target tables are skipped, and they are left unchanged.

    The company and fact loads each read their columns directly from the CSV, which is cheaper than
    materializing a parsed copy. An export is only materialized first if it contains an oversized
    file, so that the load can be parallelized across tasks.
    """
    spark = warehouse.spark
    warehouse.create_tables()

    def load_consolidated() -> None:
        if not storage.exists(spark, consolidated_csv):
            log.warning(
                "%s is missing; companies and facts keep their rows", consolidated_csv
            )
            return
        claims = read_staged_csv(
            spark, consolidated_csv, schemas.CONSOLIDATED_SCHEMA, in_order=True
        )
        if (
            storage.get_largest_file_bytes(spark, consolidated_csv)
            > _MOST_CSV_BYTES_PER_TASK
        ):
            load_claims(
                warehouse, storage.materialize(claims, "parsed-claims"), FILE_ORDER
            )
        else:
            load_claims(warehouse, claims, FILE_ORDER, check_first=True)

    run_concurrently(
        spark, load_consolidated, lambda: load_summary(warehouse, summary_csv)
    )


def load_claims(
    warehouse: Warehouse,
    consolidated: DataFrame,
    order: Sequence[str],
    check_first: bool = False,
) -> None:
    """Overwrite the fact and company tables, taking each company from its first claim by ``order``.

    With ``check_first``, the scan that builds the company dimension also parses every amount and
    completes before either table is written, so a malformed claim leaves both tables unchanged.
    """
    if check_first:
        observed_claims = consolidated.observe("amounts", count("valor_despesa"))
        companies = storage.materialize(
            star.build_company_dimension(observed_claims, order), "companies"
        )
    else:
        companies = star.build_company_dimension(consolidated, order)
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.replace(COMPANIES_TABLE, companies),
        lambda: warehouse.replace(FACTS_TABLE, consolidated),
    )


def load_summary(warehouse: Warehouse, summary_csv: str) -> None:
    """Overwrite the summary table from its CSV export, if the export exists."""
    if storage.exists(warehouse.spark, summary_csv):
        warehouse.replace(
            SUMMARY_TABLE,
            read_staged_csv(warehouse.spark, summary_csv, schemas.SUMMARY_SCHEMA),
        )
    else:
        log.warning("%s is missing; %s keeps its rows", summary_csv, SUMMARY_TABLE)


def compute_table_totals(warehouse: Warehouse) -> DataFrame:
    """Return each table's row count, distinct key count and total amount for reconciliation."""

    def aggregate_table(table: str, key_col: str, amount_col: str | None) -> DataFrame:
        decimal_amount = (col(amount_col) if amount_col else lit(None)).cast(
            "decimal(38,6)"
        )
        return warehouse.read(table).agg(
            lit(table).alias("table_name"),
            count("*").alias("n_rows"),
            count_distinct(key_col).alias("n_keys"),
            F.sum(decimal_amount).cast("double").alias("total"),
        )

    return (
        aggregate_table(COMPANIES_TABLE, "reg_ans", None)
        .unionByName(aggregate_table(FACTS_TABLE, "reg_ans", "valor_despesa"))
        .unionByName(aggregate_table(SUMMARY_TABLE, "razao_social", "total_despesas"))
    )


def replace_quarters(batch: DataFrame, path: str) -> DataFrame:
    """Write a batch to the fact table at ``path``, overwriting only the periods in the batch.

    Returns each period in the resulting table with its row count, total and ``origin``:
    ``kept``, ``added`` or ``replaced``.
    """
    spark = batch.sparkSession
    period = struct(*PERIOD_COLUMNS).alias("period")
    existing_facts = (
        read_facts(spark, path) if storage.exists(spark, path) else batch.limit(0)
    )
    existing_periods, incoming_periods = (
        df.select(*PERIOD_COLUMNS)
        .distinct()
        .select(period, lit(origin).alias("origin"))
        for df, origin in ((existing_facts, "kept"), (batch, "added"))
    )
    origin = when(count("*") > 1, "replaced").otherwise(F.min("origin")).alias("origin")
    origins = storage.checkpoint(
        existing_periods.unionByName(incoming_periods).groupBy("period").agg(origin)
    )
    replace_periods(batch, path)
    return (
        read_facts(spark, path)
        .groupBy(*PERIOD_COLUMNS)
        .agg(
            count("*").alias("n_rows"),
            F.sum("valor_despesa").cast("double").alias("total"),
        )
        .select("*", period)
        .join(origins, "period")
        .select(*PERIOD_COLUMNS, "origin", "n_rows", "total")
    )


def upsert_companies(batch: DataFrame, path: str) -> DataFrame:
    """Upsert companies into the dimension at ``path`` and return it with each row's ``outcome``.

    The result is written as a new version, so an interrupted run leaves the previous one intact.
    """
    dimension = VersionedTable(
        batch.sparkSession, path, f"{schemas.COMPANIES_SCHEMA}, outcome string"
    )
    dimension.write(
        merge_companies(dimension.latest(), batch), dimension.next_version()
    )
    return dimension.latest()


def quarantine_invalid_tax_ids(
    claims: DataFrame, companies: DataFrame, path: str
) -> DataFrame:
    """Partition the enriched claims by company tax ID validity and return the saved table.

    Claims with a valid tax ID go to ``<path>/destination=accepted``. All others go to
    ``<path>/destination=quarantine``, with the reason in ``cnpj_status``. A single write replaces
    both partitions.
    """
    companies_with_status = companies.withColumn(
        "cnpj_status", tax_id_status(col("cnpj"))
    )
    enriched = star.enrich_ledger(
        claims, star.build_company_lookup(companies_with_status, "cnpj_status")
    )
    status = coalesce("cnpj_status", lit("unmatched"))
    destination = when(status == VALID, "accepted").otherwise("quarantine")
    routed = star.select_consolidated_columns(
        enriched, "row_id", "cnpj_status"
    ).withColumns({"cnpj_status": status, "destination": destination})
    return storage.save_table(routed, path, partition_by=["destination"])
