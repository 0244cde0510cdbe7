"""Streaming jobs that incrementally update aggregate tables.

Spark holds the running aggregates as state and emits the rows updated by each micro-batch; the jobs
upsert these into their tables. Sums are exact, so results do not depend on batch boundaries.
"""

import posixpath
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from claimbook.functions.money import safe_divide, sum_or_zero
from claimbook.functions.periods import quarter_index, quarter_last_day
from claimbook.operators import filings
from claimbook.operators.joins import LookupTable
from claimbook.operators.ledger import clean_ledger, extract_claims, markers_to_null
from claimbook.operators.registry import dedupe_registry
from claimbook.operators.star import build_expense_fact
from claimbook.schemas import NOT_DETERMINED
from claimbook.sinks.versioned import KeyedTable, VersionedTable
from claimbook.storage import checkpoint
from claimbook.streaming.job import StreamJob

_STATE_TOTALS_SCHEMA = (
    "uf string, total decimal(38,6), n_rows bigint, n_companies bigint"
)
_BUCKETS_PER_QUARTER = 32


def build_current_companies_job(registry_lines: DataFrame, folder: str) -> StreamJob:
    """Maintain ``companies``: the registry line with the highest ``line_no`` for each company."""
    return _build_upsert_job(
        dedupe_registry(registry_lines).drop("n_lines"),
        ["reg_ans"],
        folder,
        "companies",
    )


def quarter_totals(ledger: DataFrame, folder: str) -> StreamJob:
    """Maintain ``totals``: claim totals and the latest arrival time per company and quarter."""
    keys = filings.COMPANY_QUARTER
    claims = markers_to_null(
        extract_claims(ledger).select(*keys, "valor_despesa", "landed_at")
    )
    totals = claims.groupBy(*keys).agg(
        F.sum("valor_despesa").cast("double").alias("total"),
        count("*").alias("n_rows"),
        F.max("landed_at").alias("last_landed_at"),
    )
    return _build_upsert_job(totals, keys, folder, "totals")


def daily_intake(ledger: DataFrame, folder: str, days_allowed: int = 90) -> StreamJob:
    """Maintain ``days``: row, claim and overdue counts and the claim total per arrival date.

    A row is overdue if it arrives more than ``days_allowed`` days after its calendar quarter ends.
    """
    landed_on = col("landed_at").cast("date")
    delay_days = datediff(landed_on, quarter_last_day(quarter_index(col("trimestre"))))
    claim_amount = when(col("is_claim"), col("valor_despesa"))
    daily_totals = (
        clean_ledger(ledger)
        .groupBy(landed_on.alias("landed_on"))
        .agg(
            count("*").alias("n_rows"),
            count(claim_amount).alias("n_claims"),
            sum_or_zero(claim_amount).cast("double").alias("total"),
            count_if(delay_days > days_allowed).alias("n_overdue"),
        )
    )
    return _build_upsert_job(daily_totals, ["landed_on"], folder, "days")


def state_report(ledger: DataFrame, companies: DataFrame, folder: str) -> StreamJob:
    """Maintain ``states``: the expenses per state (``uf``), with the exact mean per company.

    Each batch adds its sums to the previous batch's running totals. The streaming state holds the
    companies seen so far, so that each is counted only once for its ``uf``.
    """
    spark = ledger.sparkSession
    facts = build_expense_fact(extract_claims(ledger))
    company_states = companies.filter(col("uf") != NOT_DETERMINED).select(
        "reg_ans", "uf"
    )
    state_lookup = LookupTable(company_states, ["reg_ans"])
    new_companies = (
        facts.select("reg_ans").dropDuplicates().withColumn("is_new", lit(True))
    )
    amounts = facts.select("reg_ans", "valor_despesa")
    totals_table = VersionedTable(
        spark, posixpath.join(folder, "states"), _STATE_TOTALS_SCHEMA
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        company_totals = batch_df.groupBy("reg_ans").agg(
            F.sum("valor_despesa").alias("total"),
            count("valor_despesa").alias("n_rows"),
            count("is_new").alias("n_companies"),
        )
        increments = state_lookup.attach_to(checkpoint(company_totals)).drop("reg_ans")
        combined = totals_table.read([batch_id - 1] if batch_id else []).unionByName(
            increments
        )
        sum_exprs = (
            F.sum(name).alias(name) for name in ("total", "n_rows", "n_companies")
        )
        totals_table.commit(combined.groupBy("uf").agg(*sum_exprs), batch_id)

    def read_report() -> DataFrame:
        total = col("total")
        return totals_table.latest().select(
            "uf",
            total.cast("double").alias("total_despesas"),
            "n_companies",
            safe_divide(total, col("n_rows")).alias("media_por_lancamento"),
            safe_divide(total, col("n_companies")).alias("media_por_operadora"),
        )

    updates = amounts.unionByName(new_companies, allowMissingColumns=True)
    return StreamJob(updates, folder, write_batch, states=read_report)


def refilings(ledger: DataFrame, folder: str) -> StreamJob:
    """Maintain ``refiled``: the refiled quarters and the changes made by their latest filing.

    A filing's rows may span batches. Only the quarters affected by a batch are recomputed.
    """
    spark = ledger.sparkSession
    keys = list(filings.COMPANY_QUARTER)
    updates = filings.compute_filing_totals(clean_ledger(ledger))
    # A batch touches many companies but few quarters, so each quarter has only a few buckets.
    bucket_key = struct(
        "trimestre", pmod(xxhash64("reg_ans"), lit(_BUCKETS_PER_QUARTER))
    )
    path = posixpath.join(folder, "filings")
    filings_table = KeyedTable(
        spark, path, updates.schema, filings.FILING, bucket_by=bucket_key
    )
    schema = filings.find_refiled_quarters(filings_table.read()).schema
    refiled_table = KeyedTable(spark, posixpath.join(folder, "refiled"), schema, keys)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        updated_keys = filings_table.upsert(batch_df, batch_id).select(keys)
        refiled_table.upsert(
            filings.find_refiled_quarters(filings_table.read(among=updated_keys)),
            batch_id,
        )

    return StreamJob(
        updates,
        folder,
        write_batch,
        refiled=refiled_table.read,
        filings=filings_table.read,
    )


def _build_upsert_job(
    updates: DataFrame, keys: Sequence[str], folder: str, name: str
) -> StreamJob:
    table = KeyedTable(
        updates.sparkSession, posixpath.join(folder, name), updates.schema, keys
    )
    return StreamJob(updates, folder, table.upsert, **{name: table.read})
