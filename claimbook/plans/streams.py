"""Streaming jobs that replay a stored table in micro-batches and return their output table."""

from math import ceil

from pyspark.sql import DataFrame, SparkSession

from claimbook.plans import inputs
from claimbook.plans.inputs import COMPANIES_CTE, FACTS_CTE, LEDGER_CTE, sql_quarter
from claimbook.plans.ledger import CONSOLIDATE_LEDGER_SQL
from claimbook.plans.reports import STATE_TOTALS_SQL
from claimbook.sources.tables import read_table
from claimbook.storage import generate_work_path
from claimbook.streaming import claims, totals
from claimbook.streaming.sources import replay_table


def stream_archives(
    spark: SparkSession, data_dir: str, n_batches: int = 3
) -> DataFrame:
    """Ingest raw zone archives as a file stream, appending each archive's claims once."""
    files_per_batch = max(
        1, ceil(read_table(spark, data_dir, "raw_archives").count() / n_batches)
    )
    raw_zone = inputs.restore_folder(spark, data_dir, "raw_archives")
    output_path = generate_work_path(spark, "archive-claims")
    return claims.build_archive_claims_job(
        spark, raw_zone, output_path, files_per_batch
    ).catch_up()


def stream_consolidate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append claims from the ledger stream to the consolidated table."""
    ledger = replay_table(spark, data_dir, "ledger_rows")
    companies = inputs.companies(spark, data_dir)
    return claims.consolidated_claims(
        ledger, companies, generate_work_path(spark, "claims")
    ).catch_up()


STREAM_CONSOLIDATE_SQL = CONSOLIDATE_LEDGER_SQL


def stream_dedupe_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate streamed claims, since rows and entire filings can be redelivered."""
    ledger = replay_table(spark, data_dir, "ledger_rows")
    return claims.distinct_claims(
        ledger, generate_work_path(spark, "distinct-claims")
    ).catch_up()


STREAM_DEDUPE_CLAIMS_SQL = f"""
WITH {LEDGER_CTE}
SELECT DISTINCT reg_ans, trimestre, cd_conta_contabil, descricao, valor_despesa
FROM ledger WHERE is_claim
"""


def stream_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the company table from the registry stream."""
    registry = replay_table(spark, data_dir, "registry_rows")
    return totals.build_current_companies_job(
        registry, generate_work_path(spark, "companies")
    ).catch_up()


STREAM_REGISTRY_SQL = f"WITH {COMPANIES_CTE} SELECT * EXCLUDE (n_lines) FROM companies"


def stream_quarter_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update claim totals per company and quarter from the ledger stream."""
    ledger = replay_table(spark, data_dir, "ledger_rows")
    return totals.quarter_totals(
        ledger, generate_work_path(spark, "quarter-totals")
    ).catch_up()


STREAM_QUARTER_TOTALS_SQL = f"""
WITH {FACTS_CTE}
SELECT reg_ans, trimestre, sum(valor_despesa)::DOUBLE AS total, count(*) AS n_rows,
    max(landed_at) AS last_landed_at
FROM facts GROUP BY ALL
"""


def stream_state_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the per-state report from the ledger stream."""
    ledger = replay_table(spark, data_dir, "ledger_rows")
    companies = inputs.companies(spark, data_dir)
    return totals.state_report(
        ledger, companies, generate_work_path(spark, "state-report")
    ).catch_up()


STREAM_STATE_TOTALS_SQL = STATE_TOTALS_SQL


def stream_daily_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate ledger rows, claims and overdue rows by ingestion date."""
    ledger = replay_table(spark, data_dir, "ledger_rows")
    return totals.daily_intake(
        ledger, generate_work_path(spark, "daily-intake")
    ).catch_up()


STREAM_DAILY_INTAKE_SQL = f"""
WITH {LEDGER_CTE},
dated AS (SELECT *, landed_at::DATE AS landed_on, {sql_quarter("trimestre")} AS quarter FROM ledger)
SELECT landed_on, count(*) AS n_rows, count(*) FILTER (is_claim) AS n_claims,
    sum(if(is_claim, valor_despesa, 0))::DOUBLE AS total,
    count(*) FILTER (landed_on - last_day(make_date(quarter // 4, quarter % 4 * 3 + 3, 1)) > 90)
        AS n_overdue
FROM dated GROUP BY landed_on
"""


def stream_refilings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each company's refiled quarters and the change in total from the previous filing."""
    ledger = replay_table(spark, data_dir, "ledger_rows")
    return totals.refilings(ledger, generate_work_path(spark, "refilings")).catch_up()


STREAM_REFILINGS_SQL = f"""
WITH {LEDGER_CTE},
filings AS (
    SELECT reg_ans, trimestre, landed_at, sum(if(is_claim, valor_despesa, 0)) AS total
    FROM ledger WHERE reg_ans <> '' AND trimestre <> 'N/A' GROUP BY ALL),
quarters AS (
    SELECT reg_ans, trimestre, list(total ORDER BY landed_at DESC) AS totals
    FROM filings GROUP BY ALL)
SELECT reg_ans, trimestre, len(totals) AS n_filings, totals[1]::DOUBLE AS latest_total,
    totals[2]::DOUBLE AS previous_total, (totals[1] - totals[2])::DOUBLE AS difference
FROM quarters WHERE len(totals) > 1
"""
